SELECT from_stop, to_stop, count(*) AS n_legs, avg(run_s) AS avg_run_s,
       avg(planned_s) AS avg_planned_s,
       list(run_s ORDER BY run_s)[(count(*) + 1) // 2] AS median_run_s,
       max(run_s - planned_s) AS max_lost_s
FROM legs
WHERE run_s > 0 AND planned_s > 0
GROUP BY from_stop, to_stop
