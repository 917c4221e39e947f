WITH cells AS (
    SELECT matrix_id, side, i, j, sum(v) AS v FROM matrix_cells WHERE isfinite(v) GROUP BY ALL
)
SELECT matrix_id, i, j, sum(v) AS v FROM cells WHERE side IN ('a', 'b') GROUP BY ALL
