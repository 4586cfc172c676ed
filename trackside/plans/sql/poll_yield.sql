WITH kept AS (
    SELECT *, arrival_s IS NOT NULL OR departure_s IS NOT NULL AS is_live
    FROM timed_visits WHERE journey_ref IS NOT NULL AND stop_ref IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY journey_ref, stop_ref, ingest_ts ORDER BY visit_id DESC) = 1
), judged AS (
    SELECT line_ref, window_start, CASE
        WHEN NOT is_live AND lag(is_live) OVER shown THEN 'withdrawn'
        WHEN NOT is_live THEN 'unpredicted'
        WHEN sum(is_live::INT) OVER shown = 1 THEN 'first'
        WHEN arrival_s IS DISTINCT FROM lag(arrival_s) OVER shown
          OR departure_s IS DISTINCT FROM lag(departure_s) OVER shown THEN 'changed'
        ELSE 'repeated' END AS kind
    FROM kept WINDOW shown AS (PARTITION BY journey_ref, stop_ref ORDER BY ingest_ts)
)
SELECT line_ref, window_start, count(*) FILTER (kind = 'first') AS n_first,
       count(*) FILTER (kind = 'changed') AS n_changed,
       count(*) FILTER (kind = 'repeated') AS n_repeated,
       count(*) FILTER (kind = 'withdrawn') AS n_withdrawn,
       count(*) FILTER (kind = 'unpredicted') AS n_unpredicted,
       (n_first + n_changed) / count(*) AS news_share
FROM judged GROUP BY line_ref, window_start
