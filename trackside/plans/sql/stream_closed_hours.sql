SELECT * EXCLUDE (n_sightings)
FROM message_waits
WHERE window_end::TIMESTAMP <= (SELECT max(ingest_utc) - INTERVAL 10 SECOND FROM message_visits)
