WITH runs AS (
    SELECT journey_ref, lag(stop_ref) OVER route AS from_stop, stop_ref AS to_stop,
           lag(departure_s) OVER route AS leaves_s, arrival_s
    FROM calls WHERE call_order IS NOT NULL AND NOT cancelled
    WINDOW route AS (PARTITION BY journey_ref ORDER BY call_order, stop_ref)
    QUALIFY leaves_s < arrival_s
)
SELECT from_stop, to_stop, fast.journey_ref, fast.leaves_s AS departure_s,
       slow.journey_ref AS overtaken_journey_ref, slow.arrival_s - fast.arrival_s AS lead_s
FROM runs AS fast JOIN runs AS slow USING (from_stop, to_stop)
WHERE slow.leaves_s < fast.leaves_s AND slow.arrival_s > fast.arrival_s
QUALIFY row_number() OVER (
    PARTITION BY fast.journey_ref, to_stop ORDER BY slow.arrival_s DESC, slow.journey_ref DESC) = 1
