SELECT journey_ref, stop_name, destination,
       max(departure_s) AS departure_s, max(arrival_s) AS arrival_s,
       max(max(greatest(departure_s, arrival_s, ingest_s))) OVER (PARTITION BY journey_ref)
           AS last_active_s,
       IF(epoch(TIMESTAMP '2020-03-22 16:30:00') - last_active_s > 86400, 'history', 'current')
           AS stored_in
FROM timed_visits
GROUP BY journey_ref, stop_name, destination
