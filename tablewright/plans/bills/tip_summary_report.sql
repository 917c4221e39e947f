WITH amounts AS (
    SELECT * REPLACE (
        CASE WHEN isfinite(total_bill) THEN total_bill END AS total_bill,
        CASE WHEN isfinite(tip) THEN tip END AS tip
    )
    FROM bills
),
rated AS (SELECT *, tip / nullif(total_bill, 0) AS tip_pct FROM amounts)
SELECT day_name, smoker, count(*) AS n_bills, count(tip_pct) AS pct_count, min(tip_pct) AS pct_min,
    max(tip_pct) AS pct_max, avg(tip_pct) AS pct_mean, stddev_samp(tip_pct) AS pct_std,
    max(tip_pct) - min(tip_pct) AS pct_range, count(total_bill) AS bill_count,
    avg(total_bill) AS bill_mean, max(total_bill) AS bill_max, var_samp(total_bill) AS bill_var,
    max(tip) AS tip_max, coalesce(sum(party_size), 0)::BIGINT AS guests
FROM rated
WHERE day_name IS NOT NULL AND smoker IS NOT NULL
GROUP BY ALL
