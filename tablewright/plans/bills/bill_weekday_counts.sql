WITH days AS (
    SELECT unnest(range(7))::INT AS day_no,
        unnest(['Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat', 'Sun']) AS day_name
)
SELECT day_no, day_name, count(bill_id) AS n_bills
FROM days LEFT JOIN bills USING (day_name)
GROUP BY ALL
