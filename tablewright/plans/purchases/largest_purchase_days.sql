WITH dated AS (
    SELECT customer_id, loaded_on, coalesce(qty, 0) AS qty, if(isfinite(amt), amt, 0) AS amt,
        try_strptime(ymd::VARCHAR, '%Y%m%d')::DATE AS purchase_date,
        left(ymd::VARCHAR, 6) AS yearmonth
    FROM purchases
    WHERE ymd BETWEEN 10000000 AND 99999999 AND purchase_date IS NOT NULL
)
SELECT (row_number() OVER (ORDER BY sum(qty) DESC, customer_id, purchase_date))::INT AS place,
    customer_id, purchase_date, sum(qty)::BIGINT AS qty, sum(amt) AS amt
FROM dated
GROUP BY customer_id, purchase_date
QUALIFY place <= 5
