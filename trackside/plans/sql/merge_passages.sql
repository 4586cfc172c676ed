WITH sides AS (
    SELECT *, true AS was_stored FROM passages UNION ALL SELECT *, false FROM message_passages
)
SELECT journey_ref, stop_name, destination,
       max(departure_s) AS departure_s, max(arrival_s) AS arrival_s,
       CASE WHEN NOT bool_or(was_stored) THEN 'inserted'
            WHEN max(departure_s) IS DISTINCT FROM max(departure_s) FILTER (was_stored)
              OR max(arrival_s) IS DISTINCT FROM max(arrival_s) FILTER (was_stored) THEN 'updated'
            ELSE 'unchanged' END AS change_type
FROM sides GROUP BY ALL
