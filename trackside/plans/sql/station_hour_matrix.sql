SELECT stop_name,
       avg(delay_s) FILTER (window_start = '2020-03-22 15:00:00') AS avg_15,
       avg(delay_s) FILTER (window_start = '2020-03-22 16:00:00') AS avg_16,
       avg(delay_s) FILTER (window_start = '2020-03-22 17:00:00') AS avg_17,
       avg(delay_s) FILTER (window_start = '2020-03-22 18:00:00') AS avg_18,
       count(*) AS n_records
FROM waits
WHERE window_start BETWEEN '2020-03-22 15:00:00' AND '2020-03-22 18:00:00'
GROUP BY stop_name
