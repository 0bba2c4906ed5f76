-- Callbacks with their outcome and fields. DuckDB reads a repeated key's first value, not its last.
-- uses: verified_callbacks
WITH top AS (
    SELECT *,
        list_reverse(json_extract(doc, '$.*'))[
            list_position(list_reverse(json_keys(doc)), 'type')] AS kind,
        list_reverse(json_extract(doc, '$.*'))[
            list_position(list_reverse(json_keys(doc)), 'data')] AS data
    FROM verified_callbacks
), nested AS (
    SELECT *,
        list_reverse(json_extract(data, '$.*'))[
            list_position(list_reverse(json_keys(data)), 'email_id')] AS given_id,
        list_reverse(json_extract(data, '$.*'))[
            list_position(list_reverse(json_keys(data)), 'created_at')] AS given_time,
        -- In compact JSON a whole number has no fraction.
        regexp_replace(given_id::VARCHAR, '^(\d+)\.0$', '\1')::JSON AS email_id,
        regexp_replace(given_time::VARCHAR, '^(\d+)\.0$', '\1')::JSON AS event_time
    FROM top
)
SELECT *,
    email_id ->> '$' AS provider_email_id,
    event_time ->> '$' AS event_time_text,
    CASE WHEN json_type(kind) = 'VARCHAR'
        THEN regexp_replace(kind ->> '$', '^email\.', '') END AS event_type,
    CASE WHEN verdict <> 'valid' THEN 'invalid_signature'
        WHEN json_type(kind) = 'VARCHAR' AND json_type(data) <> 'NULL' THEN 'accepted'
        ELSE 'unusable_payload' END AS outcome,
    CASE outcome WHEN 'accepted' THEN 200 WHEN 'invalid_signature' THEN 403 ELSE 500
    END AS status_code
FROM nested
