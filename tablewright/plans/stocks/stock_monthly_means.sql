WITH quotes AS (
    SELECT ticker, trade_date, peer_group, CASE WHEN isfinite(close_px) THEN close_px END AS px
    FROM stock_closes
    QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY quote_id DESC) = 1
),
months AS (
    SELECT ticker, min(trade_date) AS first_date,
        unnest(range(date_diff('month', min(trade_date), max(trade_date)) + 1))::INT AS month_no
    FROM quotes
    GROUP BY ticker
),
ends AS (SELECT *, last_day(first_date + to_months(month_no)) AS month_end FROM months)
SELECT ends.ticker, month_end, strftime(month_end, '%Y-%m') AS period_name,
    year(month_end) || 'Q' || quarter(month_end) AS quarter_name, month_no, count(px) AS n_prices,
    avg(px) AS mean_close
FROM ends LEFT JOIN quotes ON quotes.ticker = ends.ticker AND last_day(trade_date) = month_end
GROUP BY ALL
