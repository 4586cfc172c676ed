WITH leaving AS (
    SELECT line_ref, stop_ref, destination_ref,
           coalesce(departure_s, aimed_departure_s) AS leaves_s,
           make_timestamp(leaves_s * 1000000)::DATE AS service_day
    FROM calls WHERE leaves_s IS NOT NULL AND NOT cancelled
), gaps AS (
    SELECT *, leaves_s - lag(leaves_s) OVER (
        PARTITION BY line_ref, stop_ref, destination_ref, service_day ORDER BY leaves_s) AS gap_s
    FROM leaving
)
SELECT line_ref, stop_ref, destination_ref, service_day, count(*) AS n_gaps,
       avg(gap_s) AS avg_gap_s, max(gap_s) AS max_gap_s,
       sum(gap_s * gap_s) / nullif(2 * sum(gap_s), 0) AS passenger_wait_s
FROM gaps WHERE gap_s IS NOT NULL GROUP BY ALL
