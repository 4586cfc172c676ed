SELECT 'wait' AS output_table, * EXCLUDE (window_end, n_sightings) FROM message_waits
UNION ALL BY NAME
SELECT 'passages' AS output_table, * FROM message_passages
