WITH lines AS (
    SELECT DISTINCT file_id, line_no, regexp_extract_all(line_text, '[^\s\v]+') AS f
    FROM purchase_log
    WHERE regexp_full_match(
        line_text, '[\s\v]*\d{1,18}[\s\v]+\d{8}[\s\v]+-?\d{1,9}[\s\v]+-?\d{1,15}(\.\d+)?[\s\v]*')
),
good AS (
    SELECT f[1]::BIGINT AS customer_id, try_strptime(f[2], '%Y%m%d')::DATE AS day,
        f[3]::BIGINT AS qty, f[4]::DOUBLE AS amt, left(f[2], 6) AS month
    FROM lines
    WHERE year(day) >= 1
),
leaders AS (
    SELECT customer_id
    FROM good
    GROUP BY customer_id, month
    QUALIFY sum(qty) = max(sum(qty)) OVER (PARTITION BY month)
        AND sum(sum(qty)) OVER (PARTITION BY month) > 0
)
SELECT customer_id, count(DISTINCT day) AS order_count, sum(qty)::BIGINT AS qty_sum,
    sum(amt) AS amt_sum, sum(qty) / nullif(sum(sum(qty)) OVER (), 0) AS qty_share,
    min(day) AS first_date, max(day) AS last_date, nullif(max(day) - min(day), 0)::INT AS life_days,
    (DATE '2023-07-01' - max(day))::INT AS recency_days,
    (SELECT count(*) FROM leaders WHERE leaders.customer_id = good.customer_id) AS months_led
FROM good
GROUP BY customer_id
