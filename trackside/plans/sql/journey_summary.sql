SELECT journey_ref, min(line_ref) AS line_ref,
       list(stop_ref ORDER BY call_order, stop_ref) AS route, count(*) AS n_calls,
       first(delay_s ORDER BY call_order, stop_ref) AS start_delay_s,
       last(arrival_s - aimed_arrival_s ORDER BY call_order, stop_ref) AS end_delay_s,
       max(delay_s) AS max_delay_s
FROM calls
WHERE call_order IS NOT NULL
GROUP BY journey_ref
