WITH rates AS (
    SELECT venue_id, bill_id, tip / total_bill AS tip_pct
    FROM bills
    WHERE isfinite(tip) AND isfinite(total_bill) AND total_bill <> 0
), best AS (
    SELECT * FROM rates
    QUALIFY row_number() OVER (PARTITION BY venue_id ORDER BY tip_pct DESC, bill_id DESC) <= 5
)
SELECT 'top' AS function_name, venue_id,
       (row_number() OVER (PARTITION BY venue_id ORDER BY tip_pct, bill_id) - 1)::INT AS row_no,
       bill_id, NULL::VARCHAR AS stat_name, tip_pct AS result
FROM best
UNION ALL
SELECT 'stats', venue_id, unnest([0, 1, 2, 3]), NULL, unnest(['min', 'max', 'count', 'mean']),
       unnest([min(tip_pct), max(tip_pct), count(*), avg(tip_pct)])
FROM rates
GROUP BY venue_id
