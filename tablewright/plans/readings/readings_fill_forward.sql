WITH series AS (
    SELECT DISTINCT reading_id, sensor, read_at, CASE WHEN isfinite(reading) THEN reading END AS v
    FROM readings
    WHERE sensor IS NOT NULL AND read_at IS NOT NULL
)
SELECT reading_id, sensor, last_value(v IGNORE NULLS) OVER along AS filled,
    coalesce(v, lag(v) OVER along, lag(v, 2) OVER along) AS filled_limit2
FROM series
WINDOW along AS (PARTITION BY sensor ORDER BY read_at, reading_id)
