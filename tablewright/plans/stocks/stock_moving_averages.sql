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
weekdays AS (
    SELECT days.ticker, d, px, row_number() OVER (PARTITION BY days.ticker ORDER BY d) AS n
    FROM days ASOF JOIN quotes ON days.ticker = quotes.ticker AND d >= trade_date
    WHERE isodow(d) <= 5
),
smoothed AS (
    SELECT today.ticker, today.d,
        sum(past.px * pow(29 / 31, today.n - past.n)) / sum(pow(29 / 31, today.n - past.n)) AS ewm30
    FROM weekdays today JOIN weekdays past ON today.ticker = past.ticker AND past.n <= today.n
    WHERE past.px IS NOT NULL
    GROUP BY ALL
)
SELECT ticker, d AS cal_date, px AS close_px,
    CASE WHEN count(px) OVER last250 = 250 THEN avg(px) OVER last250 END AS ma250,
    CASE WHEN count(px) OVER last30 >= 20 THEN avg(px) OVER last30 END AS ma30, ewm30
FROM weekdays LEFT JOIN smoothed USING (ticker, d)
WINDOW last250 AS (PARTITION BY ticker ORDER BY d ROWS 249 PRECEDING),
    last30 AS (PARTITION BY ticker ORDER BY d ROWS 29 PRECEDING)
