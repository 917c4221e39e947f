SELECT venue_id, party_size, count(*) AS n_bills
FROM bills
WHERE party_size IS NOT NULL
GROUP BY venue_id, party_size
QUALIFY row_number() OVER (PARTITION BY venue_id ORDER BY count(*) DESC, party_size) = 1
