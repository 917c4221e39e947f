WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY age, passenger_id) - 1 AS by_age,
        row_number() OVER (ORDER BY fare, passenger_id) - 1 AS by_fare, count(*) OVER () AS n
    FROM passengers
    WHERE isfinite(age) AND isfinite(fare)
)
SELECT a.by_age AS row_pos, a.by_age - a.n AS pos_from_end, a.passenger_id AS age_passenger_id,
    a.age, f.passenger_id AS fare_passenger_id, f.fare
FROM numbered a JOIN numbered f ON a.by_age = f.by_fare
WHERE row_pos % 2 = 0 OR pos_from_end >= -4
