WITH RECURSIVE best (stop_ref, travel_s, n_legs) USING KEY (stop_ref) AS (
    (SELECT stop_ref, 0::BIGINT, 0::BIGINT FROM calls WHERE call_order IS NOT NULL
     GROUP BY stop_ref ORDER BY count(*) DESC, stop_ref LIMIT 1)
    UNION ALL
    (SELECT DISTINCT ON (to_stop) to_stop, best.travel_s + planned_s AS cost, best.n_legs + 1 AS n
     FROM best JOIN legs ON from_stop = best.stop_ref AND planned_s > 0
     LEFT JOIN recurring.best AS known ON known.stop_ref = to_stop
     WHERE known.stop_ref IS NULL OR [cost, n] < [known.travel_s, known.n_legs]
     ORDER BY cost, n)
)
SELECT * FROM best
