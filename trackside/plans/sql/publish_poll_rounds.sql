WITH polls AS (
    SELECT round_id, feed, max(fetched_at) AS ingest_ts FROM stop_responses GROUP BY ALL
)
SELECT round_id, feed, ingest_ts,
       concat('{"data":[', string_agg(response, ',' ORDER BY list_position, stop_ref), ']}')
           AS payload,
       count(response) AS n_responses, count(stop_ref) - count(response) AS n_rejected
FROM polls
LEFT JOIN (FROM answers JOIN listed_stops USING (feed, stop_ref)) USING (round_id, feed)
GROUP BY ALL
