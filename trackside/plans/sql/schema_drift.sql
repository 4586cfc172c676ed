WITH RECURSIVE texts AS (
    SELECT DISTINCT message_id, ingest_ts, payload AS body FROM envelopes
    UNION ALL
    SELECT NULL, NULL, document FROM schema_templates WHERE template_name = 'standard'
), nodes AS (
    SELECT message_id, ingest_ts, '' AS path, IF(json_valid(body), body, NULL)::JSON AS node
    FROM texts WHERE json_type(node) = 'OBJECT'
    UNION ALL
    SELECT message_id, ingest_ts, path || child.step, child.node
    FROM (SELECT message_id, ingest_ts, path, unnest(CASE json_type(node)
              WHEN 'ARRAY' THEN list_transform(
                  json_extract(node, '$[*]'), lambda e: {step: '[]', node: e})
              WHEN 'OBJECT' THEN list_transform(
                  list_zip(json_keys(node), json_extract(node, '$.*')),
                  lambda m: {step: '.' || m[1], node: m[2]}) END) AS child
          FROM nodes)
), leaves AS (
    SELECT message_id, ingest_ts, path[2:] AS path
    FROM nodes WHERE json_type(node) NOT IN ('OBJECT', 'ARRAY', 'NULL')
)
SELECT path, count(*) AS n_values, count(DISTINCT message_id) AS n_messages,
       min(ingest_ts) AS first_seen, max(ingest_ts) AS last_seen
FROM leaves
GROUP BY path
HAVING count(message_id) = count(*)
