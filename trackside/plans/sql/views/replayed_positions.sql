-- The positions at every minute, from the final passages.
WITH moments AS (
    SELECT 60 * unnest(generate_series(ceil(epoch(min(ingest_ts)) / 60)::BIGINT,
                                       floor(epoch(max(ingest_ts)) / 60)::BIGINT)) AS now_s
    FROM stop_visits
), spans AS (
    SELECT journey_ref, min(departure_s) AS start_s, max(arrival_s) AS end_s
    FROM passages GROUP BY ALL
), known AS (
    FROM spans JOIN moments ON now_s > start_s AND now_s < end_s JOIN passages USING (journey_ref)
), a AS (
    FROM known WHERE departure_s < now_s
    QUALIFY departure_s = max(departure_s) OVER (PARTITION BY now_s, journey_ref)
), b AS (
    FROM known WHERE arrival_s > now_s
    QUALIFY arrival_s = min(arrival_s) OVER (PARTITION BY now_s, journey_ref)
)
SELECT now_s, journey_ref, a.stop_name AS stop_a, a.destination, a.departure_s,
       b.stop_name AS stop_b, b.destination AS final_destination, b.arrival_s,
       100 * (now_s - a.departure_s) / (b.arrival_s - a.departure_s) AS progress_pct
FROM a JOIN b USING (now_s, journey_ref)
