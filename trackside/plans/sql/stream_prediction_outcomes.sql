SELECT p.visit_id AS prediction_id, c.visit_id AS confirmation_id, journey_ref, stop_ref,
       p.arrival_s, c.ingest_s - p.arrival_s AS seen_after_s
FROM distinct_visits AS p JOIN distinct_visits AS c USING (journey_ref, stop_ref)
WHERE p.arrival_s IS NOT NULL AND p.vehicle_at_stop IS NOT TRUE AND c.vehicle_at_stop
  AND epoch_us(c.ingest_ts) - epoch_us(p.ingest_ts) BETWEEN 1 AND 1800000000
