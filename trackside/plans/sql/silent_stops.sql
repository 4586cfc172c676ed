WITH due AS (
    SELECT stop_ref, count(DISTINCT feed) AS n_feeds,
           unnest((SELECT list(DISTINCT ingest_utc::DATE) FROM timed_visits)) AS ingest_day
    FROM monitored_stops GROUP BY stop_ref
)
SELECT due.stop_ref, ingest_day, count(DISTINCT visit_id) AS n_visits, n_feeds
FROM due LEFT JOIN timed_visits AS v ON v.stop_ref = due.stop_ref AND ingest_utc::DATE = ingest_day
GROUP BY ALL
HAVING count(arrival_s) + count(departure_s) = 0
