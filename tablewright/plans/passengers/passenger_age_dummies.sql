WITH banded AS (
    SELECT passenger_id, CASE
        WHEN age > 18 AND age <= 25 THEN 0
        WHEN age > 25 AND age <= 35 THEN 1
        WHEN age > 35 AND age <= 60 THEN 2
        WHEN age > 60 AND age <= 100 THEN 3
        ELSE -1
    END AS band_no
    FROM passengers
)
SELECT passenger_id, ['Youth', 'YoungAdult', 'MiddleAged', 'Senior'][band_no + 1] AS age_band,
    band_no, (band_no = 0)::INT AS age_youth, (band_no = 1)::INT AS age_young_adult,
    (band_no = 2)::INT AS age_middle_aged, (band_no = 3)::INT AS age_senior
FROM banded
