WITH known AS (
    SELECT *, coalesce(departure_s, aimed_departure_s) AS leaves_s
    FROM timed_visits
    WHERE journey_ref IS NOT NULL AND stop_ref IS NOT NULL
      AND ingest_utc <= TIMESTAMP '2020-03-22 16:30:00'
    QUALIFY row_number() OVER (
        PARTITION BY journey_ref, stop_ref ORDER BY ingest_ts DESC, visit_id DESC) = 1
)
SELECT stop_ref,
       row_number() OVER (PARTITION BY stop_ref ORDER BY leaves_s, journey_ref)::INT
           AS board_position,
       journey_ref, destination, platform, leaves_s AS departure_s,
       known.departure_s IS NOT NULL AS is_live, delay_s
FROM known
WHERE leaves_s > epoch(TIMESTAMP '2020-03-22 16:30:00') AND NOT cancelled
QUALIFY board_position <= 5
