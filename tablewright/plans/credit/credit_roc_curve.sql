WITH known AS (SELECT * FROM credit_records WHERE status IN (0, 1) AND isfinite(bureau_score)),
ranked AS (
    SELECT status,
        rank() OVER (ORDER BY bureau_score) + (count(*) OVER (PARTITION BY bureau_score) - 1) / 2
            AS mid_rank
    FROM known
),
totals AS (
    SELECT nullif(sum(status), 0) AS bad, nullif(sum(1 - status), 0) AS good,
        (sum(mid_rank) FILTER (status = 0) - good * (good + 1) / 2) / (good * bad) AS auc
    FROM ranked
),
points AS (
    SELECT DISTINCT bureau_score AS threshold,
        (sum(status) OVER (ORDER BY bureau_score))::BIGINT AS tp,
        (sum(1 - status) OVER (ORDER BY bureau_score))::BIGINT AS fp
    FROM known
)
SELECT *, tp / (SELECT bad FROM totals) AS tpr, fp / (SELECT good FROM totals) AS fpr,
    (SELECT auc FROM totals) AS auc
FROM points
