WITH arrivals AS (
    SELECT epoch_us(ingest_ts) AS sent, (sent // 3600000000 + 1) * 3600000000 AS hour_end,
           max(sent) OVER (ORDER BY arrived_at, message_id
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
    FROM (SELECT DISTINCT message_id, ingest_ts, arrived_at FROM envelopes)
), tried AS (
    SELECT *, newest - allowed_s * 1000000 AS watermark
    FROM (SELECT unnest([10, 60, 600, 3600, 86400])::BIGINT AS allowed_s) LEFT JOIN arrivals ON true
)
SELECT allowed_s, count(sent) AS n_messages, count(*) FILTER (sent < watermark) AS n_late,
       count(*) FILTER (hour_end <= watermark) AS n_droppable,
       count(DISTINCT hour_end) FILTER (hour_end <= watermark) AS n_hours_affected
FROM tried GROUP BY allowed_s
