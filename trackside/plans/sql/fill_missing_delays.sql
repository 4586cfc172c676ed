WITH filled AS (
    SELECT *, last_value(delay_s IGNORE NULLS) OVER (
        PARTITION BY journey_ref ORDER BY call_order, stop_ref) AS known_s
    FROM calls WHERE call_order IS NOT NULL AND aimed_departure_s IS NOT NULL
)
SELECT journey_ref, stop_ref, call_order, coalesce(known_s, 0) AS delay_s,
       CASE WHEN known_s IS NULL THEN 'timetable' WHEN filled.delay_s IS NULL THEN 'carried'
            ELSE 'live' END AS basis,
       aimed_departure_s + coalesce(known_s, 0) AS departure_s
FROM filled
