WITH quotes AS (
    SELECT ticker, trade_date, peer_group, CASE WHEN isfinite(close_px) THEN close_px END AS px
    FROM stock_closes
    QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY quote_id DESC) = 1
),
changes AS (
    SELECT *, px / nullif(lag(px) OVER (PARTITION BY ticker ORDER BY trade_date), 0) - 1 AS r
    FROM quotes
    QUALIFY r IS NOT NULL
)
SELECT peer_group, year(trade_date)::INT AS yr, a.ticker AS ticker_a, b.ticker AS ticker_b,
    count(*) AS n_days,
    CASE WHEN min(a.r) < max(a.r) AND min(b.r) < max(b.r) THEN corr(a.r, b.r) END AS correlation
FROM changes a JOIN changes b USING (peer_group, trade_date)
WHERE a.ticker < b.ticker
GROUP BY ALL
