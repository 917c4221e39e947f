WITH rates AS (
    SELECT *, tip / (total_bill - tip) AS rate
    FROM bills
    WHERE isfinite(tip) AND isfinite(total_bill) AND total_bill > tip
),
spanned AS (
    SELECT rate, if(min(rate) OVER () = max(rate) OVER (), 0.5, 0) AS padding,
        min(rate) OVER () - padding AS low, max(rate) OVER () + padding AS high
    FROM rates
),
bins AS (SELECT *, unnest(range(50))::INT AS bin_no FROM (SELECT DISTINCT low, high FROM spanned)),
placed AS (SELECT rate, least(floor((rate - low) / (high - low) * 50), 49) AS bin FROM spanned)
SELECT bin_no, low + bin_no * (high - low) / 50 AS lo, low + (bin_no + 1) * (high - low) / 50 AS hi,
    count(rate) AS n_bills
FROM bins LEFT JOIN placed ON bin = bin_no
GROUP BY ALL
