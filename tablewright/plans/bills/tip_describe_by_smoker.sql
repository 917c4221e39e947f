WITH amounts AS (
    SELECT * REPLACE (
        CASE WHEN isfinite(total_bill) THEN total_bill END AS total_bill,
        CASE WHEN isfinite(tip) THEN tip END AS tip
    )
    FROM bills
),
rated AS (SELECT *, tip / nullif(total_bill, 0) AS tip_pct FROM amounts)
SELECT smoker, column_name, count(v) AS n_values, coalesce(sum(v), 0) AS total, avg(v) AS mean,
    stddev_samp(v) AS std, min(v) AS min_value, quantile_cont(v, 0.25) AS q25,
    quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max_value
FROM rated UNPIVOT INCLUDE NULLS (v FOR column_name IN (total_bill, tip, tip_pct))
WHERE smoker IS NOT NULL
GROUP BY ALL
