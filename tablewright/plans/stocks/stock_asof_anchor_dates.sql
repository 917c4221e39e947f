WITH quotes AS (
    SELECT ticker, trade_date, peer_group, CASE WHEN isfinite(close_px) THEN close_px END AS px
    FROM stock_closes
    QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY quote_id DESC) = 1
),
days AS (
    SELECT ticker,
        unnest(generate_series(min(trade_date), max(trade_date), INTERVAL 1 DAY))::DATE AS d
    FROM quotes
    GROUP BY ticker
),
anchors AS (
    SELECT *, 'wednesday' AS calendar_name FROM days WHERE isodow(d) = 3
    UNION ALL
    SELECT *, 'third_friday' FROM days WHERE isodow(d) = 5 AND day(d) BETWEEN 15 AND 21
    UNION ALL
    SELECT *, 'month_end' FROM days WHERE day(d + 1) = 1
    UNION ALL
    SELECT *, 'last_weekday' FROM days
    WHERE isodow(d) <= 5 AND month(d + if(isodow(d) = 5, 3, 1)) <> month(d)
),
priced AS (SELECT * FROM quotes WHERE px IS NOT NULL)
SELECT anchors.ticker, calendar_name, d AS anchor_date, trade_date AS price_date, px AS close_px
FROM anchors ASOF LEFT JOIN priced ON anchors.ticker = priced.ticker AND d >= trade_date
