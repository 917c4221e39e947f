SELECT bill_id, unnest(range(party_size))::INT AS guest_no, venue_id,
    CASE WHEN isfinite(total_bill) THEN total_bill END / party_size AS bill_share
FROM bills
WHERE party_size > 0
