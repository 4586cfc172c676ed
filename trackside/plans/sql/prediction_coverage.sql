SELECT line_ref, window_start, count(*) AS n_visits, count(aimed_departure_s) AS n_timetabled,
       count(delay_s) AS n_predicted, n_predicted / nullif(n_timetabled, 0) AS coverage,
       count(DISTINCT journey_ref)
           - count(DISTINCT journey_ref) FILTER (arrival_s IS NOT NULL OR departure_s IS NOT NULL)
           AS n_dark_journeys
FROM distinct_visits
GROUP BY line_ref, window_start
