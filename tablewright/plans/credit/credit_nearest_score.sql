WITH known AS (SELECT * FROM credit_records WHERE status IN (0, 1) AND isfinite(bureau_score))
SELECT probe.custid, nearest.*
FROM credit_records probe LEFT JOIN LATERAL (
    SELECT known.custid AS nearest_custid, known.bureau_score AS nearest_score,
        known.status AS nearest_status, abs(known.bureau_score - probe.bureau_score) AS gap
    FROM known
    ORDER BY gap, known.custid
    LIMIT 1
) nearest ON true
WHERE probe.status IS NULL AND isfinite(probe.bureau_score)
