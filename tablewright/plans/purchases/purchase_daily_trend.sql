WITH dated AS (
    SELECT customer_id, loaded_on, coalesce(qty, 0) AS qty, if(isfinite(amt), amt, 0) AS amt,
        try_strptime(ymd::VARCHAR, '%Y%m%d')::DATE AS purchase_date,
        left(ymd::VARCHAR, 6) AS yearmonth
    FROM purchases
    WHERE ymd BETWEEN 10000000 AND 99999999 AND purchase_date IS NOT NULL
),
days AS (SELECT customer_id, purchase_date, sum(qty) AS q, sum(amt) AS a FROM dated GROUP BY ALL)
SELECT purchase_date, count(*) AS n_customers, sum(q)::BIGINT AS qty, sum(a) AS amt,
    avg(a / nullif(q, 0)) AS mean_price
FROM days
GROUP BY ALL
