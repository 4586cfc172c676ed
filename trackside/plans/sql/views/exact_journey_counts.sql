-- Each stop's rows and distinct journeys, per day and over all days.
SELECT stop_ref, coalesce(left(window_start, 10), 'all') AS period, count(*) AS n_rows,
       count(DISTINCT journey_ref) AS n_journeys
FROM timed_visits WHERE stop_ref IS NOT NULL AND journey_ref IS NOT NULL
GROUP BY stop_ref, ROLLUP (left(window_start, 10))
