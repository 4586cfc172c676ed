SELECT visit_id, journey_ref, stop_ref, aimed_departure_s, departure_s, arrival_s, delay_s
FROM timed_visits
