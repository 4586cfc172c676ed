WITH keys AS (
    SELECT journey_ref, stop_name, destination,
           last(departure_s ORDER BY ingest_ts, visit_id) FILTER (departure_s IS NOT NULL) AS dep,
           last(arrival_s ORDER BY ingest_ts, visit_id) FILTER (arrival_s IS NOT NULL) AS arr,
           max(departure_s) AS greatest_dep, max(arrival_s) AS greatest_arr
    FROM timed_visits GROUP BY ALL
)
SELECT journey_ref, stop_name, destination, dep AS departure_s, arr AS arrival_s,
       greatest_dep - dep AS departure_excess_s, greatest_arr - arr AS arrival_excess_s
FROM keys
