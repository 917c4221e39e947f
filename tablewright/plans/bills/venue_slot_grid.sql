WITH numbered AS (
    SELECT venue_id, unnest(range(14))::INT AS slot_no FROM (SELECT DISTINCT venue_id FROM bills)
),
slots AS (
    SELECT *, ['Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat', 'Sun'][slot_no // 2 + 1] AS day_name,
        ['Lunch', 'Dinner'][slot_no % 2 + 1] AS meal
    FROM numbered
)
SELECT venue_id, slot_no, day_name, meal, count(bill_id) AS n_bills,
    coalesce(sum(party_size), 0)::BIGINT AS guests,
    avg(total_bill) FILTER (isfinite(total_bill)) AS mean_bill
FROM slots LEFT JOIN bills USING (venue_id, day_name, meal)
GROUP BY ALL
