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
means AS (
    SELECT feature, least(greatest(avg(v), min(v)), max(v)) AS mean
    FROM cells
    WHERE status IN (0, 1) AND kind = 'float'
    GROUP BY ALL
),
filled AS MATERIALIZED (
    SELECT custid, status, feature, coalesce(v, mean, 0) AS v
    FROM cells LEFT JOIN means USING (feature)
    WHERE status IN (0, 1)
),
sorted AS (SELECT feature, list(v ORDER BY v) AS s, count(*) - 1 AS top FROM filled GROUP BY ALL),
edges AS (
    SELECT feature, list_sort(list_distinct([
        s[top * k // 5 + 1]
            + (s[(top * k + 4) // 5 + 1] - s[top * k // 5 + 1]) * (top * k % 5 / 5)
        FOR k IN range(6)
    ])) AS e
    FROM sorted
),
counts AS (
    SELECT feature, e, greatest(len([edge FOR edge IN e IF edge < v]) - 1, 0)::INT AS bin_no,
        count(*) FILTER (status = 0) AS good_count, count(*) FILTER (status = 1) AS bad_count
    FROM filled JOIN edges USING (feature)
    GROUP BY ALL
),
totals AS (
    SELECT *, sum(good_count) OVER (PARTITION BY feature) AS all_good,
        sum(bad_count) OVER (PARTITION BY feature) AS all_bad
    FROM counts
),
evidence AS (
    SELECT *, good_count / nullif(all_good, 0) AS g, bad_count / nullif(all_bad, 0) AS b, CASE
        WHEN b IS NULL OR g IS NULL THEN NULL
        WHEN g = 0 THEN 'inf'::DOUBLE
        WHEN b = 0 THEN '-inf'::DOUBLE
        ELSE round_even(ln(b / g), 4)
    END AS woe
    FROM totals
),
information AS (SELECT feature, coalesce(sum((b - g) * woe), 0) AS iv FROM evidence GROUP BY ALL),
ranked AS (
    SELECT *, (row_number() OVER (ORDER BY round(iv, 9) DESC, feature))::INT AS iv_rank
    FROM information
),
best AS (SELECT * FROM filled JOIN ranked USING (feature) WHERE iv_rank <= 30),
pairs AS (
    SELECT a.feature, abs(corr(a.v, b.v)) AS r
    FROM best a JOIN best b ON a.custid = b.custid AND a.iv_rank > b.iv_rank
    GROUP BY a.feature, b.feature
    HAVING min(a.v) < max(a.v) AND min(b.v) < max(b.v)
)
SELECT feature, iv, iv_rank, max(r) AS max_corr, iv_rank <= 30 AND coalesce(max(r), 0) < 0.7 AS kept
FROM ranked LEFT JOIN pairs USING (feature)
GROUP BY feature, iv, iv_rank
