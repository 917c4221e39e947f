SELECT customer_id, ymd, qty, if(isnan(amt), NULL, amt) AS amt, custid IS NOT NULL AS has_record,
    status, bank_name, if(isnan(bureau_score), NULL, bureau_score) AS bureau_score
FROM purchases LEFT JOIN credit_records ON customer_id = custid
