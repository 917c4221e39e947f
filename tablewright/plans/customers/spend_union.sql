SELECT 'shop' AS origin, customer_id, if(isnan(amt), NULL, amt) AS amt, ymd, qty
FROM purchases
UNION ALL BY NAME
SELECT 'dining' AS origin, customer_id, if(isnan(total_bill), NULL, total_bill) AS amt, venue_id,
    if(isnan(tip), NULL, tip) AS tip
FROM bills
