WITH amounts AS (
    SELECT * REPLACE (
        CASE WHEN isfinite(total_bill) THEN total_bill END AS total_bill,
        CASE WHEN isfinite(tip) THEN tip END AS tip
    )
    FROM bills
),
sizes AS (SELECT unnest(range(max(party_size) + 1))::INT AS party_size FROM bills)
SELECT party_size, count(bill_id) AS n_bills, coalesce(sum(total_bill), 0) AS revenue
FROM sizes LEFT JOIN amounts USING (party_size)
GROUP BY ALL
