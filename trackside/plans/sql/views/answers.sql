-- Each stop's last attempt in a poll, with its body as JSON if that is an object.
SELECT *, CASE WHEN json_valid(body) THEN IF(json_type(body) = 'OBJECT', body, NULL) END AS response
FROM stop_responses
QUALIFY row_number() OVER (
    PARTITION BY round_id, feed, stop_ref ORDER BY attempt DESC, response_id DESC) = 1
