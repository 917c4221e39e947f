SELECT customer_id FROM purchases INTERSECT SELECT customer_id FROM bills
