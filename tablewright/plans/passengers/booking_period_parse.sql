WITH parts AS (
    SELECT note_id, unnest(regexp_extract(
        trim(period_text, ' '),
        '^([12]\d{3})(?:-?[Qq]([1-4])|-(0?[1-9]|1[0-2]))?$', ['yr', 'qtr', 'mon']
    ))
    FROM booking_notes
), periods AS (
    SELECT note_id,
           CASE WHEN qtr <> '' THEN 'quarter' WHEN mon <> '' THEN 'month' ELSE 'year' END AS kind,
           CASE kind WHEN 'quarter' THEN 3 WHEN 'month' THEN 1 ELSE 12 END AS span,
           make_date(yr::INT, coalesce(try_cast(qtr AS INT) * 3 - 2, try_cast(mon AS INT), 1), 1)
               AS first_day,
           (first_day + to_months(span))::DATE - 1 AS last_day,
           list_transform([first_day, (first_day + to_months(5 * span))::DATE], lambda day: CASE kind
               WHEN 'quarter' THEN year(day) || 'Q' || quarter(day)
               WHEN 'month' THEN strftime(day, '%Y-%m')
               ELSE year(day)::VARCHAR
           END) AS names
    FROM parts
    WHERE yr <> ''
)
SELECT note_id, kind AS period_kind, names[1] AS period_name,
       strftime(first_day, '%Y-%m') AS first_month, strftime(last_day, '%Y-%m') AS last_month,
       first_day, last_day, names[2] AS plus5_name,
       (datediff('month', min(first_day) OVER (PARTITION BY kind), first_day) // span)::INT
           AS periods_since
FROM booking_notes LEFT JOIN periods USING (note_id)
