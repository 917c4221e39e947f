WITH entries AS (
    SELECT feature, category, count(*) FILTER (status IS NULL) AS n_selected
    FROM (
        UNPIVOT credit_records
        ON application_no, bank_name, city_tier, job_type, sales_channel, last_query_day, remark
        INTO NAME feature VALUE category
    )
    GROUP BY ALL
)
SELECT feature, row_number() OVER in_order - 1 AS old_code, category, n_selected,
       if(n_selected > 0, count(*) FILTER (n_selected > 0) OVER in_order - 1, NULL) AS new_code
FROM entries
WINDOW in_order AS (PARTITION BY feature ORDER BY category)
