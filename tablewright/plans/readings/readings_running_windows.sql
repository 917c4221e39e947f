WITH series AS (
    SELECT DISTINCT reading_id, sensor, read_at, CASE WHEN isfinite(reading) THEN reading END AS v
    FROM readings
    WHERE sensor IS NOT NULL AND read_at IS NOT NULL
)
SELECT reading_id, sensor, CASE WHEN v IS NOT NULL THEN sum(v) OVER along END AS running_sum,
    lag(v, 2) OVER along AS lag2, lead(v, 2) OVER along AS lead2,
    v - lag(v) OVER along AS step_change,
    CASE WHEN lead(reading_id, 2) OVER along IS NOT NULL
        THEN [v, lead(v) OVER along, lead(v, 2) OVER along] END AS next3
FROM series
WINDOW along AS (PARTITION BY sensor ORDER BY read_at, reading_id)
