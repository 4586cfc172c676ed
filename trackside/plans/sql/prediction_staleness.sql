SELECT operator_ref, window_start, count(*) AS n_predictions,
       count(*) FILTER (age_s > 600) AS n_stale, avg(age_s) AS avg_age_s,
       list(age_s ORDER BY age_s)[(count(*) + 1) // 2] AS median_age_s, max(age_s) AS max_age_s
FROM (SELECT *, ingest_s - recorded_s AS age_s FROM distinct_visits)
WHERE departure_s IS NOT NULL AND age_s IS NOT NULL
GROUP BY operator_ref, window_start
