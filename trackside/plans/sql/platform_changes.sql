SELECT visit_id, journey_ref, stop_ref,
       lag(platform) OVER (PARTITION BY journey_ref, stop_ref ORDER BY ingest_ts, visit_id)
           AS old_platform,
       platform AS new_platform, ingest_ts AS changed_at,
       coalesce(aimed_departure_s, aimed_arrival_s) - ingest_s AS notice_s
FROM distinct_visits
WHERE journey_ref IS NOT NULL AND stop_ref IS NOT NULL AND platform IS NOT NULL
QUALIFY old_platform <> platform
