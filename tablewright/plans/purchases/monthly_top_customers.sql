WITH dated AS (
    SELECT customer_id, loaded_on, coalesce(qty, 0) AS qty, if(isfinite(amt), amt, 0) AS amt,
        try_strptime(ymd::VARCHAR, '%Y%m%d')::DATE AS purchase_date,
        left(ymd::VARCHAR, 6) AS yearmonth
    FROM purchases
    WHERE ymd BETWEEN 10000000 AND 99999999 AND purchase_date IS NOT NULL
),
months AS (SELECT yearmonth, customer_id, sum(qty)::BIGINT AS qty_sum FROM dated GROUP BY ALL),
leaders AS (
    SELECT *, sum(qty_sum) OVER (PARTITION BY yearmonth) AS month_qty
    FROM months
    QUALIFY rank() OVER (PARTITION BY yearmonth ORDER BY qty_sum DESC) = 1 AND month_qty > 0
)
SELECT yearmonth, customer_id, qty_sum, qty_sum / month_qty AS qty_share,
    count(*) OVER (PARTITION BY customer_id) AS months_led
FROM leaders
