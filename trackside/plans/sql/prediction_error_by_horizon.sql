WITH errors AS (
    SELECT c.line_ref, 5 * floor((p.departure_s - p.ingest_s) / 300)::BIGINT AS horizon_min,
           p.departure_s - c.departure_s AS error_s
    FROM distinct_visits AS p JOIN calls AS c USING (journey_ref, stop_ref)
    WHERE p.ingest_ts < c.ingest_ts AND error_s IS NOT NULL
)
SELECT line_ref, horizon_min, count(*) AS n_predictions, avg(error_s) AS bias_s,
       avg(abs(error_s)) AS mae_s,
       list_sort(list(abs(error_s)))[(9 * count(*) + 9) // 10] AS p90_error_s
FROM errors GROUP BY line_ref, horizon_min
