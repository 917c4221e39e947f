SELECT bill_id, venue_id, printf('%.2f', tip) AS tip_text, abs(total_bill - tip) AS row_range,
    max(total_bill) OVER venue - min(total_bill) OVER venue AS venue_range,
    CASE WHEN min(tip) OVER venue < max(tip) OVER venue
        THEN (tip - avg(tip) OVER venue) / stddev_samp(tip) OVER venue END AS tip_norm
FROM bills
WHERE isfinite(total_bill) AND isfinite(tip)
WINDOW venue AS (PARTITION BY venue_id)
