WITH polls AS (
    SELECT round_id, feed, count(DISTINCT stop_ref) FILTER (attempt > 1) AS n_retried,
           min(fetched_at) AS started_at, max(fetched_at) AS ended_at
    FROM stop_responses GROUP BY ALL
), due AS (
    SELECT round_id, feed, stop_ref, true AS listed FROM polls JOIN listed_stops USING (feed)
)
SELECT round_id, feed, count(listed) AS n_listed,
       count(listed) FILTER (http_status = 200) AS n_ok,
       count(listed) FILTER (response_id IS NOT NULL AND http_status IS DISTINCT FROM 200)
           AS n_failed,
       count(listed) FILTER (response_id IS NULL) AS n_missing,
       count(*) FILTER (listed IS NULL) AS n_unlisted, n_retried, started_at, ended_at
FROM due FULL JOIN answers USING (round_id, feed, stop_ref) JOIN polls USING (round_id, feed)
GROUP BY ALL
