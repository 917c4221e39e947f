WITH amounts AS (
    SELECT * REPLACE (
        CASE WHEN isfinite(total_bill) THEN total_bill END AS total_bill,
        CASE WHEN isfinite(tip) THEN tip END AS tip
    )
    FROM bills
),
rated AS (SELECT *, tip / nullif(total_bill, 0) AS tip_pct FROM amounts)
SELECT 'tip_pct' AS ranking, bill_id,
    (row_number() OVER (PARTITION BY smoker ORDER BY tip_pct DESC, bill_id DESC))::INT AS place,
    smoker, day_name, total_bill, tip_pct
FROM rated
WHERE smoker IS NOT NULL AND tip_pct IS NOT NULL
QUALIFY place <= 5
UNION ALL
SELECT 'total_bill', bill_id, 1, smoker, day_name, total_bill, tip_pct
FROM rated
WHERE smoker IS NOT NULL AND day_name IS NOT NULL AND total_bill IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY smoker, day_name ORDER BY total_bill DESC, bill_id DESC) = 1
