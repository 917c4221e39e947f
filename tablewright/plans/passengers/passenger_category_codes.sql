SELECT passenger_id,
    if(embarked IS NULL, -1, dense_rank() OVER (ORDER BY embarked) - 1)::INT AS port_code,
    CASE embarked WHEN 'W' THEN 0 WHEN 'E' THEN 1 WHEN 'N' THEN 2 ELSE -1 END AS main_port_no,
    main_port_no = -1 AS is_other_port,
    CASE cabin_class WHEN 1 THEN 'first' WHEN 2 THEN 'second' WHEN 3 THEN 'third' END
        AS class_label,
    CASE lower(sex) WHEN 'male' THEN 'M' WHEN 'female' THEN 'F' END AS sex_short
FROM passengers
