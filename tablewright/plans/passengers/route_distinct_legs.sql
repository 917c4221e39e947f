WITH routes AS (
    SELECT passenger_id, [p FOR p IN route_ports IF p IS NOT NULL] AS ports FROM passengers
),
legs AS (
    SELECT unnest(ports) AS a, unnest(ports[2:] || ports[:1]) AS b FROM routes WHERE len(ports) >= 2
)
SELECT least(a, b) AS port_a, greatest(a, b) AS port_b, count(*) AS n_legs FROM legs GROUP BY ALL
