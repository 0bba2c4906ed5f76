WITH erased AS (
    SELECT lower(unnest([provider_email_id, message_id])) AS id
    FROM email_queue SEMI JOIN erasure_requests USING (user_id)
), parts AS MATERIALIZED (
    SELECT *, row_number() OVER () AS part FROM (
        SELECT 'webhook_deliveries' AS table_name, received_at, body, [body] AS texts
        FROM webhook_deliveries
        UNION ALL SELECT 'event_messages', received_at, body, [body] FROM event_messages
        UNION ALL SELECT 'message_batches', received_at, record.body, [record.body]
        FROM (SELECT received_at, unnest(records) AS record FROM message_batches)
        UNION ALL SELECT 'unsubscribe_requests', received_at, body, list_concat(
            [raw_path, body, message_id], map_values(path_parameters), map_values(query_parameters))
        FROM unsubscribe_requests)
), mentions AS (
    SELECT part, lower(unnest(regexp_extract_all(text,
        '[[:xdigit:]]{8}(?:-[[:xdigit:]]{4}){3}-[[:xdigit:]]{12}'))) AS id
    FROM (SELECT part, unnest(texts) AS text FROM parts)
), judged AS (
    SELECT table_name, received_at, body,
        part IN (SELECT part FROM mentions SEMI JOIN erased USING (id)) AS tainted
    FROM parts
    UNION ALL SELECT 'message_batches', received_at, NULL, NULL FROM message_batches
)
SELECT table_name, received_at::DATE AS day, count(*) FILTER (tainted) AS removed,
    count(*) FILTER (NOT tainted) AS kept,
    coalesce(sum(strlen(body)) FILTER (NOT tainted), 0)::BIGINT AS kept_body_bytes
FROM judged
GROUP BY ALL
