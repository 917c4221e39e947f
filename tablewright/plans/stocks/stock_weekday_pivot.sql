WITH quotes AS (
    SELECT ticker, trade_date, peer_group, CASE WHEN isfinite(close_px) THEN close_px END AS px
    FROM stock_closes
    QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY quote_id DESC) = 1
)
SELECT ticker, date_trunc('week', trade_date)::DATE AS week_start,
    max(px) FILTER (isodow(trade_date) = 1) AS mon,
    max(px) FILTER (isodow(trade_date) = 2) AS tue,
    max(px) FILTER (isodow(trade_date) = 3) AS wed,
    max(px) FILTER (isodow(trade_date) = 4) AS thu,
    max(px) FILTER (isodow(trade_date) = 5) AS fri,
    max(px) FILTER (isodow(trade_date) = 6) AS sat,
    max(px) FILTER (isodow(trade_date) = 7) AS sun
FROM quotes
GROUP BY ALL
