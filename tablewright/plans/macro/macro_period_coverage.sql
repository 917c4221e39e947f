WITH spans AS (
    SELECT area_id, min(make_date(yr, 3 * qtr - 2, 1)) AS opens,
        max(make_date(yr, 3 * qtr, 1)) AS closes, closes + 31 AS due,
        count(DISTINCT (yr, qtr)) AS n_quarters
    FROM macro_quarters
    WHERE qtr BETWEEN 1 AND 4 AND yr BETWEEN 1 AND 9999
    GROUP BY area_id
)
SELECT area_id, printf('%04dQ%d', year(opens), quarter(opens)) AS first_quarter,
    printf('%04dQ%d', year(closes), quarter(closes)) AS last_quarter,
    strftime(opens, '%Y-%m') AS first_month, strftime(closes, '%Y-%m') AS last_month, n_quarters,
    date_diff('quarter', opens, closes) + 1 - n_quarters AS n_missing,
    printf('%04dQ%d', year(due), quarter(due)) AS next_quarter
FROM spans
