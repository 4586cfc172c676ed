SELECT batch_no, window_start, window_end, journey_ref, stop_ref, stop_name, destination,
       max(max(delay_s)) OVER (
           PARTITION BY window_start, journey_ref, stop_ref, stop_name, destination
           ORDER BY batch_no) AS delay_s
FROM timely_visits
GROUP BY batch_no, window_start, window_end, journey_ref, stop_ref, stop_name, destination
