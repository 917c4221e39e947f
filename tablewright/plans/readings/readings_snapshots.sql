WITH series AS (
    SELECT DISTINCT reading_id, sensor, read_at, CASE WHEN isfinite(reading) THEN reading END AS v
    FROM readings
    WHERE sensor IS NOT NULL AND read_at IS NOT NULL
),
moments AS (
    SELECT sensor,
        unnest(generate_series(min(read_at)::DATE::TIMESTAMP, max(read_at), INTERVAL 90 MINUTE))
            AS snapshot_at
    FROM series
    GROUP BY sensor
),
known AS (
    SELECT sensor, read_at, arg_max(v, reading_id) AS v FROM series WHERE v IS NOT NULL GROUP BY ALL
)
SELECT moments.sensor, snapshot_at, strftime(snapshot_at, '%Y-%m-%d %H:%M') AS snapshot_name,
    read_at AS value_at, v AS "value"
FROM moments ASOF LEFT JOIN known ON moments.sensor = known.sensor AND snapshot_at >= read_at
