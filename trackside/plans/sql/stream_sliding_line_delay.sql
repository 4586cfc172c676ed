WITH journeys AS (
    SELECT strftime(time_bucket(INTERVAL 15 MINUTE, ingest_utc) - to_minutes(back),
                    '%Y-%m-%d %H:%M:%S') AS window_start,
           line_ref, journey_ref, max(delay_s) AS delay_s
    FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM timed_visits)
    WHERE delay_s IS NOT NULL AND journey_ref IS NOT NULL
    GROUP BY ALL
)
SELECT window_start, line_ref, count(*) AS n_journeys, count(*) FILTER (delay_s >= 300) AS n_late,
       avg(delay_s) AS avg_delay_s
FROM journeys GROUP BY ALL
