WITH polls AS (
    SELECT round_id, feed,
           strftime(make_timestamp(epoch_us(max(fetched_at))), '%Y-%m-%d %H:00:00') AS window_start
    FROM stop_responses GROUP BY ALL
), visits AS (
    SELECT window_start, unnest(
        response -> '$.Siri.ServiceDelivery.StopMonitoringDelivery[*].MonitoredStopVisit[*]') AS v
    FROM answers JOIN listed_stops USING (feed, stop_ref) JOIN polls USING (round_id, feed)
), named AS (
    SELECT *, v -> '$.MonitoredVehicleJourney' AS j, j -> '$.MonitoredCall' AS c,
           unnest(c -> '$.StopPointName[*]') AS name
    FROM visits
), headed AS (
    SELECT *, unnest(c -> '$.DestinationDisplay[*]') AS display,
           list_transform(
               [c ->> '$.AimedDepartureTime', c ->> '$.ExpectedDepartureTime'],
               lambda t: CASE
                   WHEN regexp_full_match(t, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\d\.\d{3}Z')
                   THEN epoch(try_cast(left(t, 19) AS TIMESTAMP))::BIGINT END) AS seconds
    FROM named
), hourly AS (
    SELECT window_start, j ->> '$.FramedVehicleJourneyRef.DatedVehicleJourneyRef' AS journey_ref,
           v ->> '$.MonitoringRef.value' AS stop_ref, name ->> '$.value' AS stop_name,
           display ->> '$.value' AS destination, max(seconds[2] - seconds[1]) AS delay_s
    FROM headed GROUP BY ALL
)
SELECT stop_name, window_start, avg(delay_s) AS avg_delay_s, count(*) AS n_records
FROM hourly GROUP BY ALL
