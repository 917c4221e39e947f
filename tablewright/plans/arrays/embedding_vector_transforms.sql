WITH vectors AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS e, len(embedding) AS n
    FROM embeddings
    WHERE n > 0 AND len([x FOR x IN embedding IF isfinite(x)]) = n
)
SELECT vec_id, list_sum(e) AS total, [x - list_avg(e) FOR x IN e] AS centered,
    list_reverse(e) AS reversed, [0] || e || [0] AS padded,
    [if(k % 4 = 0, e[k // 4 + 1], 0) FOR k IN range(4 * n - 3)] AS spaced,
    [e[k + 1] * e[n - k] FOR k IN range(n)] AS mirrored,
    list_inner_product(e, list_reverse(e)) AS inner_product
FROM vectors
