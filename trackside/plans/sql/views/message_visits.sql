-- One row per visit, stop name and destination in the messages, with its batch by arrival.
WITH named AS (
    SELECT *, unnest(stop_call -> '$.StopPointName[*]') AS name FROM visit_objects
), headed AS (
    SELECT *, unnest(stop_call -> '$.DestinationDisplay[*]') AS display FROM named
)
SELECT message_id, ingest_ts,
       1 + (arrived_at >= TIMESTAMPTZ '2020-03-22 16:20:00+00')::INT
         + (arrived_at >= TIMESTAMPTZ '2020-03-22 16:40:00+00')::INT AS batch_no,
       journey ->> '$.FramedVehicleJourneyRef.DatedVehicleJourneyRef' AS journey_ref,
       visit ->> '$.MonitoringRef.value' AS stop_ref,
       name ->> '$.value' AS stop_name,
       display ->> '$.value' AS destination,
       stop_call ->> '$.AimedDepartureTime' AS aimed_departure,
       stop_call ->> '$.ExpectedArrivalTime' AS expected_arrival,
       stop_call ->> '$.ExpectedDepartureTime' AS expected_departure,
       list_transform(
           [aimed_departure, expected_arrival, expected_departure],
           lambda t: CASE
               WHEN regexp_full_match(t, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\d\.\d{3}Z')
               THEN epoch(try_cast(left(t, 19) AS TIMESTAMP))::BIGINT END) AS seconds,
       seconds[2] AS arrival_s, seconds[3] AS departure_s, seconds[3] - seconds[1] AS delay_s,
       make_timestamp(epoch_us(ingest_ts)) AS ingest_utc,
       strftime(ingest_utc, '%Y-%m-%d %H:00:00') AS window_start,
       strftime(ingest_utc + INTERVAL 1 HOUR, '%Y-%m-%d %H:00:00') AS window_end
FROM headed
