SELECT line_ref, aimed_day AS service_day, count(*) AS n_calls, count(delay_s) AS n_measured,
       count(*) FILTER (delay_s >= 300) AS n_late, avg((delay_s < 300)::INT) AS on_time_share,
       list(delay_s ORDER BY delay_s NULLS LAST)[(n_measured + 1) // 2] AS median_delay_s,
       list(delay_s ORDER BY delay_s NULLS LAST)[(95 * n_measured + 99) // 100] AS p95_delay_s
FROM calls
WHERE aimed_day IS NOT NULL
GROUP BY line_ref, aimed_day
