WITH quotes AS (
    SELECT ticker, trade_date, peer_group, CASE WHEN isfinite(close_px) THEN close_px END AS px
    FROM stock_closes
    QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY quote_id DESC) = 1
),
filled AS (
    SELECT ticker, trade_date, last_value(px IGNORE NULLS) OVER so_far AS stock,
        last_value(CASE WHEN isfinite(index_level) THEN index_level END IGNORE NULLS) OVER so_far
            AS market
    FROM quotes JOIN index_closes USING (trade_date)
    WINDOW so_far AS (PARTITION BY ticker ORDER BY trade_date)
),
changes AS (
    SELECT ticker, year(trade_date)::INT AS yr, stock / nullif(lag(stock) OVER so_far, 0) - 1 AS y,
        market / nullif(lag(market) OVER so_far, 0) - 1 AS x
    FROM filled
    WINDOW so_far AS (PARTITION BY ticker ORDER BY trade_date)
)
SELECT ticker, yr, count(*) AS n_days,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(y, x) END AS correlation,
    CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope,
    CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS intercept
FROM changes
WHERE x IS NOT NULL AND y IS NOT NULL
GROUP BY ALL
