WITH contacts AS (
    SELECT *, '([A-Za-z0-9._%+-]+)@([A-Za-z0-9.-]+)\.([A-Za-z]{2,4})' AS address FROM passengers
)
SELECT passenger_id, len(regexp_extract_all(contact, address))::INT AS n_addresses,
    regexp_replace(contact, address, 'REDACTED', 'g') AS redacted,
    regexp_replace(contact, address, 'Username: \1, Domain: \2, Suffix: \3', 'g') AS rewritten
FROM contacts
