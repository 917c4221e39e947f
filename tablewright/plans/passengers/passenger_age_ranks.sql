WITH ages AS (SELECT passenger_id, CASE WHEN isfinite(age) THEN age END AS age FROM passengers),
sorted AS (SELECT *, row_number() OVER (ORDER BY age NULLS LAST, passenger_id) AS n FROM ages)
SELECT passenger_id, age, n - 1 AS sort_pos, CASE WHEN age IS NOT NULL THEN n END AS rank_first,
    CASE WHEN age IS NOT NULL THEN avg(n) OVER (PARTITION BY age) END AS rank_average,
    CASE WHEN age IS NOT NULL THEN count(age) OVER (ORDER BY age DESC) END AS rank_desc_max
FROM sorted
