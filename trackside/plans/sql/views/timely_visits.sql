-- The visit rows whose hour is not behind the watermark that earlier batches have set.
SELECT *
FROM message_visits AS v
WHERE NOT EXISTS (
    FROM (SELECT batch_no, max(ingest_utc) AS newest FROM message_visits GROUP BY ALL) AS earlier
    WHERE earlier.batch_no < v.batch_no
      AND v.window_end::TIMESTAMP <= earlier.newest - INTERVAL 10 SECOND)
