WITH series AS (
    SELECT DISTINCT reading_id, sensor, read_at, CASE WHEN isfinite(reading) THEN reading END AS v
    FROM readings
    WHERE sensor IS NOT NULL AND read_at IS NOT NULL
)
SELECT sensor, time_bucket(INTERVAL 5 MINUTE, read_at) AS bin_start,
    first(v ORDER BY read_at, reading_id) AS open_value, max(v) AS high_value, min(v) AS low_value,
    last(v ORDER BY read_at, reading_id) AS close_value, count(*) AS n_values
FROM series
WHERE v IS NOT NULL
GROUP BY ALL
