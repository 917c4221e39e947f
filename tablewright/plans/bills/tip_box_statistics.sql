WITH rates AS (
    SELECT *, tip / (total_bill - tip) AS rate
    FROM bills
    WHERE isfinite(tip) AND isfinite(total_bill) AND total_bill > tip
),
fenced AS (
    SELECT day_name, rate, quantile_cont(rate, 0.25) OVER box AS q1,
        quantile_cont(rate, 0.5) OVER box AS q2, quantile_cont(rate, 0.75) OVER box AS q3,
        q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM rates
    WHERE rate < 0.5 AND day_name IS NOT NULL
    WINDOW box AS (PARTITION BY day_name)
)
SELECT day_name, count(*) AS n_bills, q1, q2, q3,
    min(rate) FILTER (rate BETWEEN low AND high) AS whisker_low,
    max(rate) FILTER (rate BETWEEN low AND high) AS whisker_high,
    count(*) FILTER (rate < low) AS n_low, count(*) FILTER (rate > high) AS n_high
FROM fenced
GROUP BY ALL
