WITH counts AS (
    SELECT grouping(day_name) = 1 AS is_total, coalesce(day_name, 'All') AS day_name,
        count(*) FILTER (party_size = 1) AS n_1,
        count(*) FILTER (party_size = 2) AS n_2,
        count(*) FILTER (party_size = 3) AS n_3,
        count(*) FILTER (party_size = 4) AS n_4,
        count(*) FILTER (party_size = 5) AS n_5,
        count(*) FILTER (party_size = 6) AS n_6,
        count(*) FILTER (party_size NOT BETWEEN 1 AND 6) AS n_other,
        count(*) AS n_all,
        nullif(count(*) FILTER (party_size BETWEEN 2 AND 5), 0) AS common
    FROM bills
    WHERE day_name IS NOT NULL AND party_size IS NOT NULL
    GROUP BY ROLLUP (day_name)
)
SELECT * EXCLUDE (common), n_2 / common AS share_2, n_3 / common AS share_3,
    n_4 / common AS share_4, n_5 / common AS share_5
FROM counts
