SELECT window_start, window_end, journey_ref, stop_ref, stop_name, destination,
       max(delay_s) AS delay_s
FROM timely_visits
GROUP BY ALL
