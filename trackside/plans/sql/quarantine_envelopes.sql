SELECT DISTINCT message_id, feed, ingest_ts,
       CASE WHEN payload IS NULL OR regexp_full_match(payload, '[ \t\r\n]*') THEN 'blank'
            WHEN NOT json_valid(payload) THEN 'malformed'
            WHEN json_type(payload) <> 'OBJECT' THEN 'malformed'
            WHEN json_type(payload, '$.data') IS DISTINCT FROM 'ARRAY' THEN 'no_data'
            WHEN json_array_length(payload, '$.data') = 0 THEN 'empty_data'
            WHEN message_id NOT IN (SELECT message_id FROM visit_objects) THEN 'no_visits'
            ELSE 'no_names' END AS reason,
       strlen(payload) AS n_bytes
FROM envelopes
WHERE message_id NOT IN (SELECT message_id FROM message_visits)
