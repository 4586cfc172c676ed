SELECT message_id, ingest_ts, journey_ref, stop_ref, stop_name, destination,
       aimed_departure, expected_arrival, expected_departure
FROM message_visits
