WITH overdue AS (
    FROM calls WHERE line_ref IS NOT NULL AND delay_s >= 300
), starts AS (
    SELECT DISTINCT line_ref, aimed_departure_s AS start_s
    FROM overdue AS o
    WHERE NOT EXISTS (
        FROM overdue AS p
        WHERE p.line_ref = o.line_ref AND p.aimed_departure_s < o.aimed_departure_s
          AND p.departure_s >= o.aimed_departure_s)
)
SELECT o.line_ref, start_s, max(departure_s) AS end_s, count(*) AS n_calls,
       count(DISTINCT journey_ref) AS n_journeys, count(DISTINCT stop_ref) AS n_stops,
       max(delay_s) AS max_delay_s
FROM overdue AS o ASOF JOIN starts AS s ON o.line_ref = s.line_ref AND aimed_departure_s >= start_s
GROUP BY ALL
