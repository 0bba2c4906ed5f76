-- The messages of all three origins, each with its fields, status id and reason for refusal.
-- uses: published_records
WITH gathered AS (
    SELECT 'feed' AS origin, NULL::BIGINT AS batch_id, record_id, received_at, body
    FROM event_messages
    UNION ALL
    SELECT 'batch', batch_id, record.record_id, received_at, record.body
    FROM (SELECT batch_id, received_at, unnest(records) AS record FROM message_batches)
    UNION ALL
    SELECT 'intake', NULL, record_id, received_at, body FROM published_records
), documents AS (
    SELECT *, CASE WHEN json_valid(body) AND NOT regexp_matches(
        regexp_replace(body, '"(\\.|[^"\\])*"', '0', 'g'), '(?i)nan|inf|,\s*[\]}]')
        THEN body::JSON END AS doc
    FROM gathered
), fields AS (
    SELECT *, [
        CASE WHEN json_type(v) = 'VARCHAR' THEN nullif(v ->> '$', '')
            WHEN try_cast(v AS DOUBLE) IS DISTINCT FROM 0 THEN v ->> '$' END
        FOR v IN [
            list_reverse(json_extract(doc, '$.*'))[list_position(list_reverse(json_keys(doc)), k)]
            FOR k IN ['resendEmailId', 'eventType', 'webhookReceivedAt']]
    ] AS given
    FROM documents
)
SELECT origin, batch_id, record_id, received_at, body,
    given[1] AS provider_email_id,
    given[2] AS event_type,
    CASE WHEN regexp_full_match(upper(given[3]),
        '\d{4}-\d\d-\d\dT([01]\d|2[0-3])(:[0-5]\d){2}(\.\d+)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)')
        THEN try_cast(upper(given[3]) AS TIMESTAMPTZ) END AS webhook_received_at,
    CASE WHEN doc IS NULL OR json_type(doc) = 'NULL' THEN 'parse_error'
        WHEN list_count(given) < 3 THEN 'missing_properties'
        WHEN webhook_received_at IS NULL THEN 'bad_time' END AS reason,
    (SELECT min(id) FROM email_statuses WHERE status = given[2]) AS status_id
FROM fields
