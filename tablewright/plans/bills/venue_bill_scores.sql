WITH paid AS (
    SELECT bill_id, venue_id, total_bill AS v FROM bills WHERE isfinite(v) AND v > 0
)
SELECT bill_id, venue_id, avg(v) OVER venue AS venue_mean, v - avg(v) OVER venue AS demeaned,
    CASE WHEN min(v) OVER venue < max(v) OVER venue
        THEN (v - avg(v) OVER venue) / stddev_samp(v) OVER venue END AS zscore,
    rank() OVER (PARTITION BY venue_id ORDER BY v DESC)
        + (count(*) OVER (PARTITION BY venue_id, v) - 1) / 2 AS venue_rank,
    (v - min(v) OVER ()) / nullif(max(v) OVER () - min(v) OVER (), 0) AS scaled
FROM paid
WINDOW venue AS (PARTITION BY venue_id)
