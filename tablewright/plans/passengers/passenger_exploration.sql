WITH raw_cells AS (
    SELECT passenger_id, survived AS y,
        unnest(['survived', 'cabin_class', 'age', 'relatives', 'fare']) AS column_name,
        unnest([survived, cabin_class, age, relatives, fare]) AS raw
    FROM passengers
),
cells AS (SELECT *, CASE WHEN isfinite(raw) THEN raw END AS v FROM raw_cells)
SELECT column_name, count(v) AS n_values, coalesce(sum(v), 0) AS total, avg(v) AS mean,
    stddev_samp(v) AS std, min(v) AS min_value, quantile_cont(v, 0.25) AS q25,
    quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max_value,
    first(passenger_id ORDER BY v DESC, passenger_id) FILTER (v IS NOT NULL) AS max_passenger_id,
    CASE WHEN min(v + 0 * y) < max(v + 0 * y) AND min(y + 0 * v) < max(y + 0 * v)
        THEN corr(v, y) END AS corr_survived
FROM cells
GROUP BY ALL
