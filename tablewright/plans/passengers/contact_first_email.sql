SELECT passenger_id,
    nullif(regexp_extract(contact, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,4}'), '')
        AS address,
    string_split(address, '@')[2] AS host, starts_with(contact, address) AS at_start
FROM passengers
