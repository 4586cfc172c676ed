WITH readings AS (
    SELECT journey_ref, ingest_ts, max(delay_s) AS delay_s
    FROM timed_visits WHERE journey_ref IS NOT NULL AND delay_s IS NOT NULL GROUP BY ALL
), decisive AS (
    SELECT *, delay_s >= 300 AS is_late FROM readings WHERE delay_s >= 300 OR delay_s < 120
), switches AS (
    FROM decisive
    QUALIFY is_late <> lag(is_late, 1, false) OVER (PARTITION BY journey_ref ORDER BY ingest_ts)
), alerts AS (
    SELECT journey_ref, ingest_ts AS opened_at,
           lead(ingest_ts) OVER (PARTITION BY journey_ref ORDER BY ingest_ts) AS closed_at
    FROM switches QUALIFY is_late
)
SELECT journey_ref, opened_at, closed_at, max(delay_s) AS peak_delay_s, count(*) AS n_readings
FROM alerts JOIN readings USING (journey_ref)
WHERE ingest_ts >= opened_at AND (closed_at IS NULL OR ingest_ts < closed_at)
GROUP BY ALL
