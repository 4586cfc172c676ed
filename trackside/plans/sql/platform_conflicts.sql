WITH stays AS (FROM calls WHERE NOT cancelled AND platform <> '' AND arrival_s < departure_s)
SELECT stop_ref, platform, comer.journey_ref, comer.arrival_s,
       there.journey_ref AS blocking_journey_ref, there.departure_s - comer.arrival_s AS blocked_s
FROM stays AS comer JOIN stays AS there USING (stop_ref, platform)
WHERE (there.arrival_s, there.journey_ref) < (comer.arrival_s, comer.journey_ref)
  AND there.departure_s > comer.arrival_s
QUALIFY row_number() OVER (
    PARTITION BY stop_ref, comer.journey_ref
    ORDER BY there.departure_s DESC, there.journey_ref DESC) = 1
