SELECT quote_id, CASE
    WHEN year(trade_date) = 2021 THEN '2021'
    WHEN year(trade_date) = 2022 AND month(trade_date) = 5 THEN '2022-05'
    WHEN trade_date BETWEEN '2023-01-06' AND '2023-01-11' THEN '2023-01-06:2023-01-11'
END AS slice_name, ticker, trade_date, close_px, peer_group
FROM stock_closes
WHERE slice_name IS NOT NULL
