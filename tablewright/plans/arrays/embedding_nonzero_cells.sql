WITH vectors AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS e, len(embedding) AS n
    FROM embeddings
    WHERE n > 0 AND len([x FOR x IN embedding IF isfinite(x)]) = n
),
places AS (SELECT vec_id, unnest(range(64)) AS k, unnest(e) AS v FROM vectors WHERE n = 64)
SELECT vec_id, k // 8 AS i, k % 8 AS j, v FROM places WHERE v <> 0
