WITH polls AS (
    FROM stop_visits
    WHERE journey_ref IS NOT NULL AND destination_ref IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY journey_ref, ingest_ts ORDER BY visit_id DESC) = 1
)
SELECT journey_ref, ingest_ts AS changed_at, line_ref,
       lag(destination_ref) OVER (PARTITION BY journey_ref ORDER BY ingest_ts)
           AS old_destination_ref,
       destination_ref AS new_destination_ref
FROM polls
QUALIFY old_destination_ref <> destination_ref
