WITH dated AS (
    SELECT customer_id, loaded_on, coalesce(qty, 0) AS qty, if(isfinite(amt), amt, 0) AS amt,
        try_strptime(ymd::VARCHAR, '%Y%m%d')::DATE AS purchase_date,
        left(ymd::VARCHAR, 6) AS yearmonth
    FROM purchases
    WHERE ymd BETWEEN 10000000 AND 99999999 AND purchase_date IS NOT NULL
),
repeaters AS (
    SELECT min(purchase_date) AS first_date, max(purchase_date) AS last_date
    FROM dated
    GROUP BY customer_id
    HAVING count(DISTINCT purchase_date) >= 2
)
SELECT (last_date - first_date)::INT AS life_days, count(*) AS n_customers
FROM repeaters
GROUP BY ALL
