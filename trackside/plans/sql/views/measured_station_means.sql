-- Each named station's mean delay in the hours that have one.
SELECT stop_name, window_start, avg(delay_s) AS avg_delay_s,
       epoch(window_start::TIMESTAMP) AS hour_s
FROM waits WHERE stop_name IS NOT NULL AND delay_s IS NOT NULL GROUP BY ALL
