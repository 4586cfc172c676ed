WITH paced AS (
    SELECT *, ingest_utc - lag(ingest_utc) OVER (PARTITION BY journey_ref ORDER BY ingest_ts) AS gap
    FROM distinct_visits WHERE journey_ref IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 900 SECOND)
                  OVER (PARTITION BY journey_ref ORDER BY ingest_ts) AS session_no
    FROM paced
)
SELECT journey_ref, min(ingest_ts) AS first_seen, max(ingest_ts) AS last_seen,
       count(*) AS n_visits, max(delay_s) AS max_delay_s
FROM numbered GROUP BY journey_ref, session_no
