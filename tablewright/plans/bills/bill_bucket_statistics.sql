WITH amounts AS (
    SELECT * REPLACE (
        CASE WHEN isfinite(total_bill) THEN total_bill END AS total_bill,
        CASE WHEN isfinite(tip) THEN tip END AS tip
    )
    FROM bills
),
sorted AS (
    SELECT list(total_bill ORDER BY total_bill) AS s, count(*) - 1 AS top
    FROM amounts
    WHERE total_bill IS NOT NULL
),
candidates AS (
    SELECT 'width' AS binning, [s[1] + k * (s[-1] - s[1]) / 4 FOR k IN range(4)] || [s[-1]] AS raw
    FROM sorted
    UNION ALL
    SELECT 'quantile', [
        s[top * k // 10 + 1]
            + (s[(top * k + 9) // 10 + 1] - s[top * k // 10 + 1]) * (top * k % 10 / 10)
        FOR k IN range(11)
    ]
    FROM sorted
),
edges AS (SELECT binning, list_sort(list_distinct(raw)) AS e FROM candidates),
bins AS (SELECT *, unnest(range(greatest(len(e) - 1, 1)))::INT AS bin_no FROM edges)
SELECT binning, bin_no,
    e[bin_no + 1] - if(binning = 'width' AND bin_no = 0, 0.001 * (e[-1] - e[1]), 0) AS lo,
    coalesce(e[bin_no + 2], e[1]) AS hi, count(total_bill) AS n_bills, count(tip) AS tip_count,
    min(tip) AS tip_min, max(tip) AS tip_max, avg(tip) AS tip_mean
FROM bins LEFT JOIN amounts
    ON (bin_no = 0 OR total_bill > e[bin_no + 1]) AND total_bill <= coalesce(e[bin_no + 2], e[1])
WHERE len(e) > 0
GROUP BY ALL
