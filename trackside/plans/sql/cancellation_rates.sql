WITH journeys AS (
    SELECT min(line_ref) AS line_ref, min(ingest_utc)::DATE AS service_day, count(*) AS n_calls,
           count(*) FILTER (cancelled) AS n_off,
           journey_ref IN (SELECT journey_ref FROM timed_visits
                           WHERE cancelled AND stop_ref IS NOT NULL) AS ever_off
    FROM calls GROUP BY journey_ref
)
SELECT line_ref, service_day, count(*) AS n_journeys,
       count(*) FILTER (n_off = n_calls) AS n_cancelled,
       count(*) FILTER (n_off > 0 AND n_off < n_calls) AS n_partial,
       count(*) FILTER (n_off = 0 AND ever_off) AS n_restored,
       n_cancelled / n_journeys AS cancelled_share
FROM journeys GROUP BY line_ref, service_day
