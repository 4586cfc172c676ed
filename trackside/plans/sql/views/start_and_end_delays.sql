-- The journeys whose delay is known at both ends.
SELECT journey_ref, first(delay_s ORDER BY call_order, stop_ref) AS start_delay_s,
       last(arrival_s - aimed_arrival_s ORDER BY call_order, stop_ref) >= 300 AS is_late,
       first(ingest_s ORDER BY call_order, stop_ref) AS set_out_s, max(ingest_s) AS settled_s
FROM calls WHERE call_order IS NOT NULL
GROUP BY journey_ref
HAVING count(*) > 1 AND start_delay_s IS NOT NULL AND is_late IS NOT NULL
