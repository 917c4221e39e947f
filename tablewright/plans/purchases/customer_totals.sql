WITH dated AS (
    SELECT customer_id, loaded_on, coalesce(qty, 0) AS qty, if(isfinite(amt), amt, 0) AS amt,
        try_strptime(ymd::VARCHAR, '%Y%m%d')::DATE AS purchase_date,
        left(ymd::VARCHAR, 6) AS yearmonth
    FROM purchases
    WHERE ymd BETWEEN 10000000 AND 99999999 AND purchase_date IS NOT NULL
)
SELECT customer_id, count(DISTINCT purchase_date) AS order_count, sum(qty)::BIGINT AS qty_sum,
    sum(amt) AS amt_sum, sum(qty) / nullif(sum(sum(qty)) OVER (), 0) AS qty_share,
    min(purchase_date) AS first_date, max(purchase_date) AS last_date,
    nullif(last_date - first_date, 0)::INT AS life_days,
    (DATE '2023-07-01' - last_date)::INT AS recency_days
FROM dated
GROUP BY customer_id
