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
),
texts AS (
    SELECT application_no, bank_name, city_tier, job_type, sales_channel, last_query_day, remark
    FROM credit_records
),
counts AS (
    SELECT feature, kind, v, NULL AS t, count(*) AS n, count(v) AS held FROM cells GROUP BY ALL
    UNION ALL
    SELECT feature, 'text', NULL, t, count(*), count(t)
    FROM texts UNPIVOT INCLUDE NULLS (t FOR feature IN (COLUMNS(*)))
    GROUP BY ALL
)
SELECT feature, kind, sum(held)::BIGINT AS n_present, sum(n - held) / sum(n) AS null_rate,
    count(*) FILTER (held > 0) AS n_distinct, max(held) AS top_count,
    first(v ORDER BY held DESC, v) AS top_number, first(t ORDER BY held DESC, t) AS top_text,
    null_rate < 0.5 AS kept
FROM counts
GROUP BY feature, kind
