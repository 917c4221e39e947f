WITH vectors AS (
    SELECT vec_id, embedding::DOUBLE[] AS x
    FROM embeddings
    WHERE len(embedding) = len([e FOR e IN embedding IF isfinite(e)])
), matrix_rows AS (
    SELECT vec_id, x, unnest(range(len(x))) AS i, unnest(x) AS own FROM vectors
)
SELECT vec_id, i::INT AS i,
       [1 / nullif(own - (other + 0.5), 0) FOR other IN x] AS cauchy,
       [own * (other + 0.5) FOR other IN x] AS outer_product
FROM matrix_rows
