SELECT window_start, avg(delay_s) AS avg_delay_s, count(*) AS n_records,
       count(delay_s) AS n_measured
FROM waits
GROUP BY ALL
