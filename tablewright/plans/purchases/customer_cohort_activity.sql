WITH dated AS (
    SELECT customer_id, try_strptime(ymd::VARCHAR, '%Y%m%d')::DATE AS day,
           coalesce(qty, 0) AS qty, if(isfinite(amt), amt, 0) AS amt
    FROM purchases
    WHERE ymd BETWEEN 10000000 AND 99999999 AND day IS NOT NULL
), members AS (
    SELECT 'first' AS cohort_kind, min(day) AS cohort_date, customer_id FROM dated GROUP BY 3
    UNION ALL
    SELECT 'last', max(day), customer_id FROM dated GROUP BY 3
), calendars AS (
    SELECT *, cohort_date + (day_no - if(cohort_kind = 'last', 19, 0))::INT AS cal_date
    FROM (SELECT *, unnest(range(20)) AS day_no FROM members)
)
SELECT cohort_kind, cohort_date, day_no::INT AS day_no, cal_date,
       count(DISTINCT calendars.customer_id) AS n_customers,
       count(DISTINCT dated.customer_id) AS n_active,
       coalesce(sum(qty), 0)::BIGINT AS qty, coalesce(sum(amt), 0) AS amt
FROM calendars LEFT JOIN dated ON dated.customer_id = calendars.customer_id AND day = cal_date
GROUP BY ALL
