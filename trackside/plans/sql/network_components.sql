WITH RECURSIVE links AS (
    SELECT from_stop, to_stop FROM legs UNION SELECT to_stop, from_stop FROM legs
), reach AS (
    SELECT DISTINCT stop_ref, stop_ref AS origin FROM calls WHERE call_order IS NOT NULL
    UNION
    SELECT to_stop, origin FROM reach JOIN links ON from_stop = stop_ref WHERE origin < to_stop
)
SELECT stop_ref, min(origin) AS component, count(*) OVER (PARTITION BY min(origin)) AS n_stops
FROM reach GROUP BY stop_ref
