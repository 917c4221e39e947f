WITH decoded AS (
    SELECT DISTINCT reading_id,
        CASE WHEN dev_x = -1000 THEN 0 WHEN dev_x <> -999 AND NOT isnan(dev_x) THEN dev_x END AS x,
        CASE WHEN dev_y = -1000 THEN 0 WHEN dev_y <> -999 AND NOT isnan(dev_y) THEN dev_y END AS y,
        CASE WHEN dev_z = -1000 THEN 0 WHEN dev_z <> -999 AND NOT isnan(dev_z) THEN dev_z END AS z
    FROM readings
)
SELECT reading_id, list_count([x, y, z]) = 3 AS is_complete,
    greatest(abs(x), abs(y), abs(z)) > 3 AS is_outlier,
    if(abs(x) > 3, 3 * sign(x), x) AS dev_x,
    if(abs(y) > 3, 3 * sign(y), y) AS dev_y,
    if(abs(z) > 3, 3 * sign(z), z) AS dev_z
FROM decoded
WHERE list_count([x, y, z]) >= 2
