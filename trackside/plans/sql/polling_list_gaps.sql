WITH served AS (
    SELECT DISTINCT journey_ref, stop_ref FROM stop_visits WHERE stop_ref IS NOT NULL
), voices AS (
    SELECT stop_ref, min(feed) AS feed, 1000000 // count(DISTINCT feed) AS say
    FROM monitored_stops GROUP BY ALL
), pollers AS (
    SELECT journey_ref, feed FROM served JOIN voices USING (stop_ref) GROUP BY journey_ref, feed
    QUALIFY row_number() OVER (PARTITION BY journey_ref ORDER BY sum(say) DESC, feed) = 1
), unlisted AS (
    SELECT stop_ref, feed, count(journey_ref) AS n
    FROM (FROM served ANTI JOIN voices USING (stop_ref)) LEFT JOIN pollers USING (journey_ref)
    GROUP BY ALL
)
SELECT stop_ref, 'unlisted' AS finding, first(feed ORDER BY feed IS NULL, n DESC, feed) AS feed,
       sum(n)::BIGINT AS n_journeys
FROM unlisted GROUP BY stop_ref
UNION ALL
SELECT stop_ref, 'never_served', feed, 0 FROM voices ANTI JOIN served USING (stop_ref)
