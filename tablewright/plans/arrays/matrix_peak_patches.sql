WITH cells AS (
    SELECT matrix_id, side, i, j, sum(v) AS v FROM matrix_cells WHERE isfinite(v) GROUP BY ALL
),
peaks AS (
    SELECT matrix_id, side, i, first(j ORDER BY v DESC, j) AS peak_j FROM cells GROUP BY ALL
),
places AS (SELECT *, unnest(range(25)) AS k FROM peaks)
SELECT p.matrix_id, p.side, p.i, peak_j, list(coalesce(v, 0) ORDER BY k) AS patch
FROM places p LEFT JOIN cells c ON c.matrix_id = p.matrix_id AND c.side = p.side
    AND c.i = p.i + k // 5 - 2 AND c.j = peak_j + k % 5 - 2
GROUP BY ALL
