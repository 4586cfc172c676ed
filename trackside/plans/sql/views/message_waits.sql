SELECT window_start, window_end, journey_ref, stop_ref, stop_name, destination,
       max(delay_s) AS delay_s, count(*) AS n_sightings
FROM message_visits
GROUP BY ALL
