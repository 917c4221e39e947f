WITH latest AS (
    SELECT *
    FROM macro_quarters
    QUALIFY row_number() OVER (PARTITION BY area_id, yr, qtr ORDER BY vintage DESC) = 1
)
SELECT area_id, yr || 'Q' || qtr AS period_name, last_day(make_date(yr, 3 * qtr, 1)) AS period_end,
    item, item_value
FROM latest UNPIVOT (item_value FOR item IN (realgdp, infl, unemp))
WHERE qtr BETWEEN 1 AND 4 AND yr BETWEEN 1000 AND 9999 AND isfinite(item_value)
