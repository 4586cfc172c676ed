WITH RECURSIVE measured AS (
    FROM calls WHERE delay_s IS NOT NULL
), late AS (
    SELECT c.*, coalesce(
        (SELECT IF(p.delay_s >= 300, p.visit_id, NULL) FROM measured AS p
         WHERE p.journey_ref = c.journey_ref AND p.aimed_departure_s < c.aimed_departure_s
         ORDER BY p.aimed_departure_s DESC, p.visit_id DESC LIMIT 1),
        (SELECT IF(p.delay_s >= 300, p.visit_id, NULL) FROM measured AS p
         WHERE p.line_ref = c.line_ref AND p.stop_ref = c.stop_ref
           AND p.destination_ref = c.destination_ref
           AND c.aimed_departure_s - p.aimed_departure_s BETWEEN 1 AND 1800
         ORDER BY p.aimed_departure_s DESC, p.visit_id DESC LIMIT 1)) AS parent_id
    FROM measured AS c WHERE delay_s >= 300
), chains AS (
    SELECT visit_id, journey_ref AS root_journey_ref, stop_ref AS root_stop_ref,
           0::BIGINT AS n_links
    FROM late WHERE parent_id IS NULL
    UNION ALL
    SELECT late.visit_id, root_journey_ref, root_stop_ref, n_links + 1
    FROM chains JOIN late ON late.parent_id = chains.visit_id
)
SELECT journey_ref, stop_ref, delay_s, root_journey_ref, root_stop_ref, n_links
FROM late JOIN chains USING (visit_id)
