SELECT CASE grouping(operator_ref, line_ref, stop_ref)
           WHEN 0 THEN 'stop' WHEN 1 THEN 'line' WHEN 3 THEN 'operator' ELSE 'network' END AS grain,
       operator_ref, line_ref, stop_ref, count(*) AS n_calls,
       count(DISTINCT journey_ref) AS n_journeys, count(delay_s) AS n_measured,
       avg(delay_s) AS avg_delay_s, max(delay_s) AS max_delay_s
FROM calls
GROUP BY ROLLUP (operator_ref, line_ref, stop_ref)
HAVING n_calls > 0
