SELECT journey_ref, stop_name, destination,
       max(departure_s) AS departure_s, max(arrival_s) AS arrival_s
FROM message_visits
GROUP BY ALL
