SELECT visit_id, ingest_ts, journey_ref, stop_ref, stop_name, destination,
       aimed_departure, expected_arrival, expected_departure
FROM stop_visits
WHERE stop_ref IN (SELECT stop_ref FROM monitored_stops)
