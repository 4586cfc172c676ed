SELECT window_start,
       row_number() OVER (PARTITION BY window_start ORDER BY avg(delay_s) DESC, stop_name)::INT
           AS station_rank,
       stop_name, avg(delay_s) AS avg_delay_s, count(*) AS n_measured
FROM waits
WHERE stop_name IS NOT NULL AND delay_s IS NOT NULL
GROUP BY window_start, stop_name
QUALIFY station_rank <= 10
