WITH known AS (
    SELECT *, epoch(TIMESTAMP '2020-03-22 16:30:00')::BIGINT AS now_s FROM message_passages
), a AS (
    FROM known WHERE departure_s < now_s
    QUALIFY departure_s = max(departure_s) OVER (PARTITION BY journey_ref)
), b AS (
    FROM known WHERE arrival_s > now_s
    QUALIFY arrival_s = min(arrival_s) OVER (PARTITION BY journey_ref)
)
SELECT now_s, journey_ref, a.stop_name AS stop_a, a.destination, a.departure_s,
       b.stop_name AS stop_b, b.destination AS final_destination, b.arrival_s,
       100 * (now_s - a.departure_s) / (b.arrival_s - a.departure_s) AS progress_pct
FROM a JOIN b USING (now_s, journey_ref)
