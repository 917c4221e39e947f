WITH points AS (SELECT * FROM track_points WHERE isfinite(pos_x) AND isfinite(pos_y)),
ends AS (
    SELECT *, first_value(pos_x) OVER track AS x0, first_value(pos_y) OVER track AS y0,
        last_value(pos_x) OVER track - x0 AS dx, last_value(pos_y) OVER track - y0 AS dy
    FROM points
    WINDOW track AS (
        PARTITION BY track_id ORDER BY step_no, point_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
    )
)
SELECT point_id, track_id, sqrt(pos_x ** 2 + pos_y ** 2) AS radius,
    atan2(if(pos_y = 0, 0, pos_y), if(pos_x = 0, 0, pos_x)) AS angle,
    abs(dx * (pos_y - y0) - dy * (pos_x - x0)) / nullif(sqrt(dx ** 2 + dy ** 2), 0) AS line_distance
FROM ends
