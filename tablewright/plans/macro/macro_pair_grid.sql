WITH latest AS (
    SELECT *
    FROM macro_quarters
    QUALIFY row_number() OVER (PARTITION BY area_id, yr, qtr ORDER BY vintage DESC) = 1
),
logs AS (
    SELECT area_id, yr, qtr, var, CASE WHEN isfinite(v) AND v > 0 THEN ln(v) END AS log_level
    FROM latest UNPIVOT INCLUDE NULLS (v FOR var IN (cpi, m1, tbilrate, unemp))
),
changes AS (
    SELECT *, log_level - lag(log_level) OVER (PARTITION BY area_id, var ORDER BY yr, qtr) AS c
    FROM logs
),
used AS (SELECT * FROM changes QUALIFY count(c) OVER (PARTITION BY area_id, yr, qtr) = 4),
binned AS (
    SELECT *, min(c) OVER (PARTITION BY var) AS low, max(c) OVER (PARTITION BY var) AS high,
        if(low = high, 0, least(floor((c - low) / (high - low) * 25), 24))::INT AS bin
    FROM used
)
SELECT x.var AS var_x, y.var AS var_y, x.bin AS bin_x, y.bin AS bin_y, count(*) AS n_rows
FROM binned x JOIN binned y USING (area_id, yr, qtr)
WHERE x.var <= y.var
GROUP BY ALL
