WITH paced AS (
    SELECT *, max(ingest_utc) OVER () - max(ingest_utc) OVER (PARTITION BY journey_ref) AS silence,
           ingest_utc - lag(ingest_utc) OVER (PARTITION BY journey_ref ORDER BY ingest_utc) AS gap
    FROM timed_visits WHERE journey_ref IS NOT NULL
), remembered AS (
    FROM paced WHERE silence <= INTERVAL 24 HOUR
    QUALIFY ingest_utc >= max(ingest_utc) FILTER (gap IS NULL OR gap > INTERVAL 24 HOUR)
        OVER (PARTITION BY journey_ref)
)
SELECT journey_ref, stop_name, destination,
       max(departure_s) AS departure_s, max(arrival_s) AS arrival_s
FROM remembered GROUP BY ALL
