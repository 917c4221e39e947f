WITH cells AS (
    SELECT matrix_id, side, i, j, sum(v) AS v FROM matrix_cells WHERE isfinite(v) GROUP BY ALL
),
mirror AS (SELECT matrix_id, side, j AS i, i AS j, v AS t FROM cells)
SELECT matrix_id, side, i, j, coalesce(t, 0) AS transposed,
    if(i = j, v, coalesce(v, 0) + coalesce(t, 0)) AS v
FROM cells FULL JOIN mirror USING (matrix_id, side, i, j)
