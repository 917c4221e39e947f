WITH cells AS (
    SELECT matrix_id, side, i, j, sum(v) AS v FROM matrix_cells WHERE isfinite(v) GROUP BY ALL
)
SELECT a.matrix_id, a.i, b.j, sum(a.v * b.v) AS v, count(*) AS n_terms
FROM cells a JOIN cells b ON a.matrix_id = b.matrix_id AND a.j = b.i
WHERE a.side = 'a' AND b.side = 'b'
GROUP BY ALL
