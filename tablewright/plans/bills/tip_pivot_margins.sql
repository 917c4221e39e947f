WITH amounts AS (
    SELECT * REPLACE (
        CASE WHEN isfinite(total_bill) THEN total_bill END AS total_bill,
        CASE WHEN isfinite(tip) THEN tip END AS tip
    )
    FROM bills
),
rated AS (SELECT *, tip / nullif(total_bill, 0) AS tip_pct FROM amounts)
SELECT grouping(meal) = 1 AS is_total, coalesce(meal, 'All') AS meal,
    coalesce(day_name, 'All') AS day_name,
    avg(tip_pct) FILTER (smoker = 'No') AS pct_no,
    avg(tip_pct) FILTER (smoker = 'Yes') AS pct_yes,
    avg(tip_pct) AS pct_all,
    avg(party_size) FILTER (smoker = 'No') AS size_no,
    avg(party_size) FILTER (smoker = 'Yes') AS size_yes,
    avg(party_size) AS size_all,
    count(*) AS n_bills
FROM rated
WHERE smoker IN ('No', 'Yes') AND meal IS NOT NULL AND day_name IS NOT NULL
    AND party_size IS NOT NULL AND tip_pct IS NOT NULL
GROUP BY GROUPING SETS ((meal, day_name), ())
