SELECT area_id, yr, qtr, max(vintage) AS latest_vintage,
    arg_max(realgdp, vintage) FILTER (isfinite(realgdp)) AS realgdp,
    arg_max(infl, vintage) FILTER (isfinite(infl)) AS infl,
    arg_max(unemp, vintage) FILTER (isfinite(unemp)) AS unemp,
    arg_max(cpi, vintage) FILTER (isfinite(cpi)) AS cpi,
    arg_max(m1, vintage) FILTER (isfinite(m1)) AS m1,
    arg_max(tbilrate, vintage) FILTER (isfinite(tbilrate)) AS tbilrate
FROM macro_quarters
GROUP BY ALL
