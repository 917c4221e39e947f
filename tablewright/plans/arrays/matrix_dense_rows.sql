WITH cells AS (
    SELECT matrix_id, side, i, floor(j / 64)::BIGINT AS piece_no, j, sum(v) AS v
    FROM matrix_cells
    WHERE isfinite(v)
    GROUP BY ALL
), pieces AS (
    SELECT matrix_id, side, i, piece_no, list(j ORDER BY j) AS places, list(v ORDER BY j) AS held
    FROM cells
    GROUP BY ALL
)
SELECT matrix_id, side, i, piece_no, len(places)::INT AS n_cells,
       [coalesce(held[list_position(places, 64 * piece_no + p)], 0) FOR p IN range(64)] AS elements
FROM pieces
