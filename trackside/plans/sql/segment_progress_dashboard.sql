WITH known AS (
    SELECT *, epoch(TIMESTAMP '2020-03-22 16:30:00')::BIGINT AS now_s FROM passages
), a AS (
    FROM known WHERE departure_s < now_s
    QUALIFY departure_s = max(departure_s) OVER (PARTITION BY journey_ref)
), b AS (
    FROM known WHERE arrival_s > now_s
    QUALIFY arrival_s = min(arrival_s) OVER (PARTITION BY journey_ref)
)
SELECT a.destination, a.stop_name AS stop_a, b.stop_name AS stop_b,
       sum(100 * (now_s - a.departure_s) / (b.arrival_s - a.departure_s)) AS total_progress_pct,
       count(*) AS n_records
FROM a JOIN b USING (now_s, journey_ref)
GROUP BY ALL
