SELECT 'wait' AS table_name,
       unnest(['window_start', 'window_end', 'journey_ref', 'stop_ref', 'stop_name', 'destination',
               'delay_s']) AS column_name,
       count(*) AS n_records,
       unnest([count(window_start), count(window_end), count(journey_ref), count(stop_ref),
               count(stop_name), count(destination), count(delay_s)]) AS n_values,
       unnest([NULL, NULL, NULL, NULL, NULL, NULL, sum(delay_s)::BIGINT]) AS total
FROM waits
UNION ALL
SELECT 'passages', unnest(['journey_ref', 'stop_name', 'destination', 'departure_s', 'arrival_s']),
       count(*),
       unnest([count(journey_ref), count(stop_name), count(destination), count(departure_s),
               count(arrival_s)]),
       unnest([NULL, NULL, NULL, sum(departure_s)::BIGINT, sum(arrival_s)::BIGINT])
FROM passages
