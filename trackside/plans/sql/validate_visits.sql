WITH tried AS (
    SELECT visit_id, unnest([
        IF(nullif(journey_ref, '') IS NULL OR nullif(stop_ref, '') IS NULL, 'missing_key', NULL),
        IF(nullif(stop_name, '') IS NULL OR nullif(destination, '') IS NULL, 'missing_name', NULL),
        IF(list_count([aimed_arrival, expected_arrival, aimed_departure, expected_departure])
           > list_count(seconds[1:4]), 'bad_time', NULL),
        IF(coalesce(aimed_arrival, aimed_departure) IS NULL, 'no_timetable', NULL),
        IF(arrival_s > departure_s, 'arrival_after_departure', NULL)
    ]) AS broken_rule, line_ref, ingest_ts
    FROM distinct_visits
)
SELECT * FROM tried WHERE broken_rule IS NOT NULL
