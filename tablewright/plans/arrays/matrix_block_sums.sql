WITH cells AS (
    SELECT matrix_id, side, i, j, sum(v) AS v FROM matrix_cells WHERE isfinite(v) GROUP BY ALL
),
placed AS (
    SELECT matrix_id, side, v, unnest(['row', 'column', 'block']) AS kind,
        unnest([i, 0, i >> 2]) AS out_i, unnest([0, j, j >> 2]) AS out_j
    FROM cells
)
SELECT matrix_id, side, kind, out_i, out_j, count(*) AS n_cells, sum(v) AS total,
    bool_and(v = 0) AS all_zero
FROM placed
GROUP BY ALL
