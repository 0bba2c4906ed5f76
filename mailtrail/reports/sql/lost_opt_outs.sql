-- uses: request_outcomes
WITH texts AS (
    SELECT request_id, received_at, unnest(list_concat([raw_path, body, r.message_id],
        map_values(path_parameters), map_values(query_parameters))) AS text
    FROM unsubscribe_requests r JOIN request_outcomes USING (request_id)
    WHERE outcome IN ('bad_body', 'missing_id', 'invalid_id')
), found AS (
    SELECT DISTINCT request_id, received_at, lower(unnest(regexp_extract_all(text,
        '[[:xdigit:]]{8}(?:-[[:xdigit:]]{4}){3}-[[:xdigit:]]{12}'))) AS message_id
    FROM texts
)
SELECT message_id, count(*) AS requests,
    first(request_id ORDER BY received_at, request_id) AS first_request_id,
    min(received_at) AS first_received_at
FROM found
WHERE message_id IN (SELECT lower(message_id) FROM email_queue)
    AND message_id NOT IN (SELECT lower(message_id) FROM unsubscribes)
    AND message_id NOT IN (SELECT message_id FROM request_outcomes WHERE outcome = 'unsubscribed')
GROUP BY message_id
