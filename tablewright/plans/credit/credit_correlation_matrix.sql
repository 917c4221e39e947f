WITH numbers AS (
    SELECT custid, status, COLUMNS(* EXCLUDE (
        custid, saved_index, status,
        application_no, bank_name, city_tier, job_type, sales_channel, last_query_day, remark
    ))::DOUBLE
    FROM credit_records
),
cells AS (
    SELECT custid, status, feature, CASE WHEN isfinite(raw) THEN raw END AS v,
        if(column_type = 'DOUBLE', 'float', 'integer') AS kind
    FROM numbers UNPIVOT INCLUDE NULLS (raw FOR feature IN (COLUMNS(* EXCLUDE (custid, status))))
    JOIN (DESCRIBE credit_records) ON feature = column_name
)
SELECT a.feature AS feature_a, b.feature AS feature_b, count(a.v + b.v) AS n_pairs,
    CASE WHEN min(a.v + 0 * b.v) < max(a.v + 0 * b.v) AND min(b.v + 0 * a.v) < max(b.v + 0 * a.v)
        THEN corr(a.v, b.v) END AS correlation
FROM cells a JOIN cells b ON a.custid = b.custid AND a.feature <= b.feature
GROUP BY ALL
