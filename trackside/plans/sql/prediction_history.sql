WITH kept AS (
    FROM timed_visits WHERE journey_ref IS NOT NULL AND stop_ref IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY journey_ref, stop_ref, ingest_ts ORDER BY visit_id DESC) = 1
), starts AS (
    SELECT *, row_number() OVER shown AS place,
           count(*) OVER (PARTITION BY journey_ref, stop_ref) AS n_kept
    FROM kept WINDOW shown AS (PARTITION BY journey_ref, stop_ref ORDER BY ingest_ts)
    QUALIFY place = 1 OR arrival_s IS DISTINCT FROM lag(arrival_s) OVER shown
                      OR departure_s IS DISTINCT FROM lag(departure_s) OVER shown
)
SELECT journey_ref, stop_ref, row_number() OVER versions AS version_no, arrival_s, departure_s,
       ingest_ts AS valid_from, lead(ingest_ts) OVER versions AS valid_to,
       coalesce(lead(place) OVER versions, n_kept + 1) - place AS n_rounds
FROM starts WINDOW versions AS (PARTITION BY journey_ref, stop_ref ORDER BY ingest_ts)
