-- Each journey's successive calls.
SELECT lag(stop_ref) OVER route AS from_stop, stop_ref AS to_stop,
       arrival_s - lag(departure_s) OVER route AS run_s,
       aimed_arrival_s - lag(aimed_departure_s) OVER route AS planned_s
FROM calls
WHERE call_order IS NOT NULL
WINDOW route AS (PARTITION BY journey_ref ORDER BY call_order, stop_ref)
QUALIFY from_stop IS NOT NULL
