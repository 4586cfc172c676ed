WITH journeys AS (
    SELECT journey_ref, min(line_ref) AS line_ref, min(departure_s) AS start_s,
           max(arrival_s) AS end_s
    FROM calls GROUP BY ALL HAVING end_s > start_s
), pieces AS (
    SELECT journey_ref, line_ref, hour_no, greatest(start_s, hour_no * 3600) AS start_s,
           least(end_s, hour_no * 3600 + 3600) AS end_s
    FROM (SELECT *, unnest(generate_series(start_s // 3600, (end_s - 1) // 3600)) AS hour_no
          FROM journeys)
), starts AS (
    SELECT p.*, count(*) AS n_running
    FROM pieces AS p JOIN pieces AS q
      ON p.line_ref IS NOT DISTINCT FROM q.line_ref AND p.hour_no = q.hour_no
     AND q.start_s <= p.start_s AND p.start_s < q.end_s
    GROUP BY ALL
)
SELECT line_ref,
       strftime(make_timestamp(hour_no * 3600000000), '%Y-%m-%d %H:%M:%S') AS window_start,
       count(*) AS n_journeys, max(n_running) AS peak_running,
       sum(end_s - start_s)::BIGINT AS train_seconds
FROM starts GROUP BY ALL
