WITH cells AS (
    SELECT passenger_id, unnest(range(5)) AS place,
        unnest([survived::VARCHAR, cabin_class::VARCHAR, relatives::VARCHAR, sex, embarked]) AS v
    FROM passengers
)
SELECT v IS NULL AS is_missing, coalesce(v, '') AS value_text,
    count(*) FILTER (place = 0) AS n_survived,
    count(*) FILTER (place = 1) AS n_cabin_class,
    count(*) FILTER (place = 2) AS n_relatives,
    count(*) FILTER (place = 3) AS n_sex,
    count(*) FILTER (place = 4) AS n_embarked,
    min(passenger_id) AS first_passenger_id
FROM cells
GROUP BY ALL
