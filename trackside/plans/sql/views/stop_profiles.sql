-- Each stop's mean delay in the four periods of the day.
SELECT stop_ref,
       coalesce(avg(delay_s) FILTER (hour <= 9), avg(delay_s)) AS morning_s,
       coalesce(avg(delay_s) FILTER (hour BETWEEN 10 AND 14), avg(delay_s)) AS midday_s,
       coalesce(avg(delay_s) FILTER (hour BETWEEN 15 AND 18), avg(delay_s)) AS peak_s,
       coalesce(avg(delay_s) FILTER (hour >= 19), avg(delay_s)) AS evening_s
FROM (SELECT *, aimed_departure_s % 86400 // 3600 AS hour FROM calls WHERE delay_s IS NOT NULL)
GROUP BY stop_ref
