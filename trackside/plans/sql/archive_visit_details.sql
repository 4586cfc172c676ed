WITH timed AS (
    SELECT *, list_transform(
        [stop_call ->> '$.AimedArrivalTime', stop_call ->> '$.ExpectedArrivalTime',
         stop_call ->> '$.AimedDepartureTime', stop_call ->> '$.ExpectedDepartureTime',
         visit ->> '$.RecordedAtTime'],
        lambda t: CASE
            WHEN regexp_full_match(t, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\d\.\d{3}Z')
            THEN try_cast(left(t, 19) || '+00' AS TIMESTAMPTZ) END) AS times
    FROM visit_objects
)
SELECT DISTINCT message_id, response_no, delivery_no, visit_no, ingest_ts,
       journey ->> '$.LineRef.value' AS line_ref,
       journey ->> '$.OperatorRef.value' AS operator_ref,
       journey ->> '$.FramedVehicleJourneyRef.DatedVehicleJourneyRef' AS journey_ref,
       journey ->> '$.TrainNumbers.TrainNumberRef[0].value' AS train_number,
       journey ->> '$.JourneyNote[0].value' AS journey_note,
       visit ->> '$.MonitoringRef.value' AS stop_ref,
       stop_call ->> '$.StopPointName[0].value' AS stop_name,
       journey ->> '$.DestinationRef.value' AS destination_ref,
       stop_call ->> '$.DestinationDisplay[0].value' AS destination,
       try_cast(stop_call ->> '$.Order' AS BIGINT) AS call_order,
       times[1] AS aimed_arrival, times[2] AS expected_arrival,
       times[3] AS aimed_departure, times[4] AS expected_departure,
       stop_call ->> '$.ArrivalStatus' AS arrival_status,
       stop_call ->> '$.ArrivalPlatformName.value' AS platform,
       try_cast(stop_call ->> '$.VehicleAtStop' AS BOOLEAN) AS vehicle_at_stop,
       times[5] AS recorded_at
FROM timed
