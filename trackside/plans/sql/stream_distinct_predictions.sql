SELECT DISTINCT journey_ref, stop_ref, recorded_s, arrival_s, departure_s
FROM timed_visits
WHERE journey_ref IS NOT NULL AND stop_ref IS NOT NULL
  AND (arrival_s IS NOT NULL OR departure_s IS NOT NULL)
