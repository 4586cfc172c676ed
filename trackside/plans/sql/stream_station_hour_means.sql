SELECT stop_name, window_start, avg(delay_s) AS avg_delay_s, count(*) AS n_records
FROM message_waits
GROUP BY ALL
