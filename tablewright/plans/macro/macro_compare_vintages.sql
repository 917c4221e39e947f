WITH pairs AS (
    SELECT area_id, yr, qtr, item, max(v) FILTER (vintage = 1 AND isfinite(v)) AS old_value,
        max(v) FILTER (vintage = 2 AND isfinite(v)) AS new_value
    FROM macro_quarters
        UNPIVOT INCLUDE NULLS (v FOR item IN (realgdp, infl, unemp, cpi, m1, tbilrate))
    WHERE vintage IN (1, 2)
    GROUP BY ALL
)
SELECT *, CASE
    WHEN old_value IS NULL AND new_value IS NULL THEN 'neither'
    WHEN new_value IS NULL THEN 'only_old'
    WHEN old_value IS NULL THEN 'only_new'
    WHEN old_value = new_value THEN 'equal'
    WHEN abs(old_value - new_value) <= 1e-8 + 1e-5 * abs(new_value) THEN 'close'
    ELSE 'different'
END AS verdict
FROM pairs
