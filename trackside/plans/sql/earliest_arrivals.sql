WITH RECURSIVE rides AS (
    SELECT lag(stop_ref) OVER journey AS from_stop, stop_ref AS to_stop,
           lag(coalesce(departure_s, aimed_departure_s)) OVER journey AS leaves_s,
           coalesce(arrival_s, aimed_arrival_s) AS ends_s
    FROM calls WHERE call_order IS NOT NULL AND NOT cancelled
    WINDOW journey AS (PARTITION BY journey_ref ORDER BY call_order, stop_ref)
), reach (stop_ref, arrival_s) AS (
    (SELECT to_stop, epoch(TIMESTAMP '2020-03-22 16:00:00')::BIGINT FROM rides
     GROUP BY to_stop ORDER BY count(*) DESC, to_stop LIMIT 1)
    UNION
    SELECT to_stop, ends_s FROM reach JOIN rides ON from_stop = stop_ref
    WHERE leaves_s >= arrival_s AND ends_s > leaves_s
)
SELECT stop_ref, min(arrival_s) AS arrival_s,
       min(arrival_s) - epoch(TIMESTAMP '2020-03-22 16:00:00')::BIGINT AS travel_s
FROM reach GROUP BY stop_ref
