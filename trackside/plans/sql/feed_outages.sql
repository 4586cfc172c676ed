SELECT feed, lag(ingest_ts) OVER (PARTITION BY feed ORDER BY ingest_ts) AS silent_from,
       ingest_ts AS silent_until, (epoch_us(ingest_ts) - epoch_us(silent_from)) // 1000000 AS gap_s
FROM (SELECT DISTINCT feed, ingest_ts FROM envelopes WHERE feed IS NOT NULL)
QUALIFY epoch_us(ingest_ts) - epoch_us(silent_from) > 900000000
