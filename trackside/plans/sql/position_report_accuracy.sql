WITH trains AS (
    SELECT now_s, journey_ref,
           bool_or(s.progress_pct IS NOT NULL) AS shown,
           bool_or(h.progress_pct IS NOT NULL) AS running,
           min(abs(s.progress_pct - h.progress_pct)) FILTER (
               s.stop_a IS NOT DISTINCT FROM h.stop_a AND s.stop_b IS NOT DISTINCT FROM h.stop_b
           ) AS error_pct
    FROM known_positions AS s FULL JOIN replayed_positions AS h USING (now_s, journey_ref)
    WHERE now_s % 300 = 0
    GROUP BY ALL
)
SELECT strftime(make_timestamp(now_s * 1000000), '%Y-%m-%d %H:00:00') AS window_start,
       count(*) FILTER (shown) AS n_shown, count(*) FILTER (running) AS n_running,
       count(error_pct) AS n_right, avg(error_pct) AS avg_error_pct
FROM trains
GROUP BY ALL
