WITH sightings AS (
    SELECT journey_ref, stop_ref, count(DISTINCT visit_id) AS n_sightings,
           min(ingest_ts) AS first_seen, max(ingest_ts) AS last_seen
    FROM stop_visits GROUP BY ALL
)
SELECT journey_ref, stop_ref, line_ref, call_order, arrival_status, aimed_arrival_s, arrival_s,
       aimed_departure_s, departure_s, delay_s, n_sightings, first_seen, last_seen
FROM calls JOIN sightings USING (journey_ref, stop_ref)
