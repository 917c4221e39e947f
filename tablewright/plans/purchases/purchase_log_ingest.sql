WITH lines AS (
    SELECT DISTINCT file_id, line_no, regexp_extract_all(line_text, '[^ \t\n\v\f\r]+') AS f
    FROM purchase_log
),
checked AS (
    SELECT *, CASE
        WHEN coalesce(len(f), 0) = 0 THEN 'blank'
        WHEN len(f) <> 4 THEN 'field_count'
        WHEN NOT regexp_full_match(f[1], '\d{1,18}') THEN 'bad_id'
        WHEN NOT regexp_full_match(f[2], '\d{8}') OR f[2] LIKE '0000%'
            OR try_strptime(f[2], '%Y%m%d') IS NULL THEN 'bad_date'
        WHEN NOT regexp_full_match(f[3], '-?\d{1,9}') THEN 'bad_qty'
        WHEN NOT regexp_full_match(f[4], '-?\d{1,15}(\.\d+)?') THEN 'bad_amt'
        ELSE 'ok'
    END AS verdict, CASE WHEN verdict = 'ok' THEN f END AS good
    FROM lines
)
SELECT file_id, line_no, verdict, good[1]::BIGINT AS customer_id,
    strptime(good[2], '%Y%m%d')::DATE AS purchase_date, good[3]::BIGINT AS qty,
    good[4]::DOUBLE AS amt
FROM checked
