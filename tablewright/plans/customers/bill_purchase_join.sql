SELECT customer_id, bill_id, ymd, qty, if(isnan(total_bill), NULL, total_bill) AS amount_x,
    if(isnan(amt), NULL, amt) AS amount_y
FROM bills JOIN purchases USING (customer_id)
