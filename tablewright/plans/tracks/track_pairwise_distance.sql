WITH points AS (SELECT * FROM track_points WHERE isfinite(pos_x) AND isfinite(pos_y))
SELECT track_id, a.point_id AS point_a, b.point_id AS point_b,
    sqrt((a.pos_x - b.pos_x) ** 2 + (a.pos_y - b.pos_y) ** 2) AS distance
FROM points a JOIN points b USING (track_id)
WHERE a.point_id < b.point_id
