WITH keys AS (
    SELECT window_start, window_end, journey_ref, stop_ref, stop_name, destination,
           max(delay_s) AS delay_s, max(delay_s) FILTER (was_stored) AS old_delay_s,
           IF(bool_or(was_stored), 'updated', 'inserted') AS change_type
    FROM (SELECT *, arrived_at < TIMESTAMPTZ '2020-03-22 16:20:00+00' AS was_stored
          FROM timed_visits)
    GROUP BY ALL
)
SELECT * FROM keys WHERE change_type = 'inserted' OR delay_s IS DISTINCT FROM old_delay_s
