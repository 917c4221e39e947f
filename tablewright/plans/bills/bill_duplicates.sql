SELECT bill_id,
    row_number() OVER (
        PARTITION BY venue_id, customer_id, if(isnan(total_bill), NULL, total_bill),
            if(isnan(tip), NULL, tip), smoker, day_name, meal, party_size
        ORDER BY bill_id
    ) > 1 AS is_repeat,
    row_number() OVER (PARTITION BY venue_id, day_name ORDER BY bill_id) = 1 AS is_first,
    row_number() OVER (PARTITION BY venue_id, day_name ORDER BY bill_id DESC) = 1 AS is_last
FROM bills
