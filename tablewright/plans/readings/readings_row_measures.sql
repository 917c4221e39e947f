WITH decoded AS (
    SELECT DISTINCT reading_id, flag_bits,
        CASE WHEN dev_x = -1000 THEN 0 WHEN dev_x <> -999 AND isfinite(dev_x) THEN dev_x END AS x,
        CASE WHEN dev_y = -1000 THEN 0 WHEN dev_y <> -999 AND isfinite(dev_y) THEN dev_y END AS y,
        CASE WHEN dev_z = -1000 THEN 0 WHEN dev_z <> -999 AND isfinite(dev_z) THEN dev_z END AS z
    FROM readings
)
SELECT reading_id, list_count([x, y, z])::INT AS dev_count,
    coalesce(x, 0) + coalesce(y, 0) AS plane_sum, plane_sum + coalesce(z, 0) AS dev_sum,
    (x + y + z) / 3 AS dev_mean, greatest(x, y, z) - least(x, y, z) AS dev_range,
    exp(-(x * x + y * y) / 2) AS bell, floor(x) AS x_floor, trunc(x) AS x_trunc,
    sign(x) * ceil(abs(x)) AS x_away,
    CASE WHEN flag_bits IS NOT NULL THEN [((flag_bits >> k) & 1)::INT FOR k IN range(7, -1, -1)] END
        AS bits
FROM decoded
