WITH spellings AS (
    SELECT stop_ref, stop_name, count(DISTINCT visit_id) AS n
    FROM stop_visits WHERE stop_name <> '' GROUP BY ALL
), stops AS (
    SELECT stop_ref, first(stop_name ORDER BY n DESC, stop_name) AS usual_name,
           count(stop_name) AS n_spellings, coalesce(sum(n) - max(n), 0)::BIGINT AS n_other_visits
    FROM (SELECT DISTINCT stop_ref FROM stop_visits WHERE stop_ref IS NOT NULL)
    LEFT JOIN spellings USING (stop_ref)
    GROUP BY stop_ref
)
SELECT *, count(usual_name) OVER (PARTITION BY usual_name) AS n_stops_sharing FROM stops
