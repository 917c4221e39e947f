WITH lines AS (
    SELECT DISTINCT file_id, line_no, regexp_extract_all(line_text, '[^ \t\n\v\f\r]+') AS f
    FROM purchase_log
),
fields AS (
    SELECT unnest(['id', 'date', 'qty', 'amt']) AS field_name, unnest(f[1:4]) AS raw
    FROM lines
    WHERE len(f) > 0
),
typed AS (
    SELECT *, regexp_full_match(raw, '-?\d{1,18}') AS is_integer,
        regexp_full_match(raw, '-?\d{1,18}\.\d+') AS is_decimal,
        CASE WHEN is_integer OR is_decimal THEN raw::DOUBLE END AS number
    FROM fields
)
SELECT field_name, count(*) - count(raw) AS n_absent, count(*) FILTER (is_integer) AS n_integer,
    count(*) FILTER (is_decimal) AS n_decimal, count(raw) - count(number) AS n_text,
    min(number) AS min_value, max(number) AS max_value, avg(number) AS mean
FROM typed
GROUP BY ALL
