WITH batches AS (
    SELECT DISTINCT 1 + (arrived_at >= TIMESTAMPTZ '2020-03-22 16:20:00+00')::INT
                      + (arrived_at >= TIMESTAMPTZ '2020-03-22 16:40:00+00')::INT AS batch_no
    FROM envelopes
), known AS (
    SELECT b.batch_no, journey_ref, stop_name, destination,
           max(departure_s) AS departure_s, max(arrival_s) AS arrival_s,
           floor(epoch(max(max(ingest_utc)) OVER (PARTITION BY b.batch_no)))::BIGINT AS now_s
    FROM batches AS b JOIN message_visits AS v ON v.batch_no <= b.batch_no
    GROUP BY b.batch_no, journey_ref, stop_name, destination
), a AS (
    FROM known WHERE departure_s < now_s
    QUALIFY departure_s = max(departure_s) OVER (PARTITION BY batch_no, journey_ref)
), b AS (
    FROM known WHERE arrival_s > now_s
    QUALIFY arrival_s = min(arrival_s) OVER (PARTITION BY batch_no, journey_ref)
)
SELECT batch_no, now_s, journey_ref, a.stop_name AS stop_a, a.destination, a.departure_s,
       b.stop_name AS stop_b, b.destination AS final_destination, b.arrival_s,
       100 * (now_s - a.departure_s) / (b.arrival_s - a.departure_s) AS progress_pct
FROM a JOIN b USING (batch_no, now_s, journey_ref)
