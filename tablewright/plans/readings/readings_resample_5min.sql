WITH series AS (
    SELECT DISTINCT reading_id, sensor, read_at, CASE WHEN isfinite(reading) THEN reading END AS v
    FROM readings
    WHERE sensor IS NOT NULL AND read_at IS NOT NULL
),
binned AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, read_at) AS floored,
        if(floored = read_at, floored, floored + INTERVAL 5 MINUTE) AS bin_end
    FROM series
),
bins AS (
    SELECT sensor, unnest(generate_series(min(bin_end), max(bin_end), INTERVAL 5 MINUTE)) AS bin_end
    FROM binned
    GROUP BY sensor
)
SELECT sensor, bin_end, bin_end - INTERVAL 1 SECOND AS bin_label, count(v) AS n_values,
    coalesce(sum(v), 0) AS total
FROM bins LEFT JOIN binned USING (sensor, bin_end)
GROUP BY ALL
