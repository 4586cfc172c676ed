-- The newest visit per journey and stop.
SELECT *, make_timestamp(aimed_departure_s * 1000000)::DATE AS aimed_day
FROM timed_visits
WHERE journey_ref IS NOT NULL AND stop_ref IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY journey_ref, stop_ref ORDER BY ingest_ts DESC, visit_id DESC) = 1
