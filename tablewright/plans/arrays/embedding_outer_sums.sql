WITH vectors AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS e, len(embedding) AS n
    FROM embeddings
    WHERE n > 0 AND len([x FOR x IN embedding IF isfinite(x)]) = n
),
places AS (
    SELECT label, e, unnest(range(4096))::INT AS flat_pos
    FROM vectors
    WHERE n = 64 AND label IS NOT NULL
)
SELECT label, flat_pos // 64 AS i, flat_pos % 64 AS j, flat_pos,
    sum(e[flat_pos // 64 + 1] * e[flat_pos % 64 + 1]) AS v
FROM places
GROUP BY ALL
