-- Every visit object in the messages, with its place.
WITH responses AS (
    SELECT message_id, ingest_ts, arrived_at,
           unnest(items) AS response, generate_subscripts(items, 1) AS response_no
    FROM (SELECT *, json_extract(IF(json_valid(payload), payload, NULL), '$.data[*]') AS items
          FROM envelopes)
), deliveries AS (
    SELECT * EXCLUDE (response, items),
           unnest(items) AS delivery, generate_subscripts(items, 1) AS delivery_no
    FROM (SELECT *, response -> '$.Siri.ServiceDelivery.StopMonitoringDelivery[*]' AS items
          FROM responses)
), entries AS (
    SELECT * EXCLUDE (delivery, items),
           unnest(items) AS visit, generate_subscripts(items, 1) AS visit_no
    FROM (SELECT *, delivery -> '$.MonitoredStopVisit[*]' AS items FROM deliveries)
)
SELECT *, visit -> '$.MonitoredVehicleJourney' AS journey, journey -> '$.MonitoredCall' AS stop_call
FROM entries
WHERE json_type(visit) = 'OBJECT'
