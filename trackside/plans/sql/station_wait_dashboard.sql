WITH means AS (
    SELECT stop_name, window_start, avg(delay_s) AS avg_delay_s, count(*) AS n_records
    FROM waits GROUP BY ALL
), keyed AS (
    SELECT *, max(avg_delay_s) FILTER (window_start = '2020-03-22 16:00:00')
                  OVER (PARTITION BY stop_name) AS chosen_s
    FROM means
)
SELECT * EXCLUDE (chosen_s),
       dense_rank() OVER (ORDER BY chosen_s DESC NULLS LAST, stop_name NULLS LAST) AS station_rank
FROM keyed
