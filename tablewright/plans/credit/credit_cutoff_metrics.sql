WITH known AS (SELECT * FROM credit_records WHERE status IN (0, 1) AND isfinite(bureau_score)),
rules AS (SELECT status, bureau_score, unnest([550, 600, 650]) AS cutoff FROM known),
counts AS (
    SELECT cutoff,
        count(*) FILTER (status = 1 AND bureau_score < cutoff) AS tp,
        count(*) FILTER (status = 0 AND bureau_score < cutoff) AS fp,
        count(*) FILTER (status = 1 AND bureau_score >= cutoff) AS fn,
        count(*) FILTER (status = 0 AND bureau_score >= cutoff) AS tn
    FROM rules
    GROUP BY ALL
)
SELECT *, (tp + tn) / (tp + fp + fn + tn) AS accuracy,
    coalesce(tp / nullif(tp + fp, 0), 0) AS precision_score,
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
    (tp / nullif(tp + fn, 0) + tn / nullif(tn + fp, 0)) / 2 AS auc
FROM counts
