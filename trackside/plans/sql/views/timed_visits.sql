-- The visit archive with its times in epoch seconds.
SELECT *,
       list_transform(
           [aimed_arrival, expected_arrival, aimed_departure, expected_departure, recorded_at],
           lambda t: CASE
               WHEN regexp_full_match(t, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\d\.\d{3}Z')
               THEN epoch(try_cast(left(t, 19) AS TIMESTAMP))::BIGINT END) AS seconds,
       seconds[1] AS aimed_arrival_s, seconds[2] AS arrival_s,
       seconds[3] AS aimed_departure_s, seconds[4] AS departure_s, seconds[5] AS recorded_s,
       departure_s - aimed_departure_s AS delay_s,
       make_timestamp(epoch_us(ingest_ts)) AS ingest_utc,
       floor(epoch(ingest_utc))::BIGINT AS ingest_s,
       strftime(ingest_utc, '%Y-%m-%d %H:00:00') AS window_start,
       strftime(ingest_utc + INTERVAL 1 HOUR, '%Y-%m-%d %H:00:00') AS window_end,
       coalesce(upper(arrival_status) = 'CANCELLED', false) AS cancelled
FROM stop_visits
