WITH routes AS (
    SELECT passenger_id, [p FOR p IN route_ports IF p IS NOT NULL] AS ports FROM passengers
)
SELECT passenger_id, ports, list_unique(ports)::INT AS n_distinct
FROM routes
WHERE list_has_any(ports, [0, 1]) AND list_has_any(ports, [1, 2]) AND n_distinct > 1
