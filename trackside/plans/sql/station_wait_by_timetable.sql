WITH due AS (
    SELECT stop_name, max(delay_s) AS delay_s,
           strftime(make_timestamp(aimed_departure_s * 1000000), '%Y-%m-%d %H:00:00') AS hour_due
    FROM timed_visits WHERE aimed_departure_s IS NOT NULL
    GROUP BY hour_due, journey_ref, stop_ref, stop_name, destination
)
SELECT stop_name, hour_due AS window_start, avg(delay_s) AS avg_delay_s, count(*) AS n_records
FROM due GROUP BY stop_name, hour_due
