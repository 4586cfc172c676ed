-- Each call with a delay, beside the oldest earlier sighting that had one.
SELECT c.journey_ref, c.stop_ref, v.delay_s AS early_delay_s, c.delay_s AS final_delay_s,
       v.ingest_s AS early_s, c.ingest_s AS settled_s
FROM calls AS c JOIN timed_visits AS v USING (journey_ref, stop_ref)
WHERE c.delay_s IS NOT NULL AND v.delay_s IS NOT NULL AND v.ingest_ts < c.ingest_ts
QUALIFY row_number() OVER (PARTITION BY journey_ref, stop_ref ORDER BY v.ingest_ts, v.visit_id) = 1
