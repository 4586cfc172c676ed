SELECT stop_ref, count(*) AS n_calls, avg(dwell_s) AS avg_dwell_s, avg(planned_s) AS avg_planned_s,
       max(dwell_s) AS max_dwell_s, count(*) FILTER (dwell_s > planned_s) AS n_overruns
FROM (SELECT stop_ref, departure_s - arrival_s AS dwell_s,
             aimed_departure_s - aimed_arrival_s AS planned_s
      FROM calls)
WHERE dwell_s >= 0 AND planned_s >= 0
GROUP BY stop_ref
