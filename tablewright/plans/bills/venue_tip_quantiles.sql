WITH amounts AS (
    SELECT * REPLACE (
        CASE WHEN isfinite(total_bill) THEN total_bill END AS total_bill,
        CASE WHEN isfinite(tip) THEN tip END AS tip
    )
    FROM bills
),
rated AS (SELECT *, tip / nullif(total_bill, 0) AS tip_pct FROM amounts)
SELECT venue_id, count(tip_pct) AS n_rates, quantile_cont(tip_pct, 0.25) AS q25,
    quantile_cont(tip_pct, 0.5) AS q50, quantile_cont(tip_pct, 0.75) AS q75,
    quantile_cont(tip_pct, 0.9) AS q90,
    sum(tip_pct * party_size) / nullif(sum(party_size) FILTER (tip_pct IS NOT NULL), 0)
        AS weighted_mean
FROM rated
GROUP BY ALL
