WITH amounts AS (
    SELECT * REPLACE (
        CASE WHEN isfinite(total_bill) THEN total_bill END AS total_bill,
        CASE WHEN isfinite(tip) THEN tip END AS tip
    )
    FROM bills
)
SELECT bill_id, tip IS NULL AS tip_missing, coalesce(tip, 0) AS tip_or_zero,
    coalesce(tip, avg(tip) OVER ()) AS tip_or_mean,
    coalesce(tip, avg(tip) OVER (PARTITION BY venue_id)) AS tip_or_venue_mean,
    coalesce(party_size::DOUBLE, CASE meal WHEN 'Lunch' THEN 1.5 WHEN 'Dinner' THEN 2.5 END)
        AS size_filled,
    coalesce(smoker, 'unknown') AS smoker_filled
FROM amounts
