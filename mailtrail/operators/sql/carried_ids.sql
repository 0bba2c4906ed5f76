-- The carrier that counts in each unsubscribe request, and the id in it.
WITH documents AS (
    SELECT *, CASE WHEN json_valid(body) AND NOT regexp_matches(
        regexp_replace(body, '"(\\.|[^"\\])*"', '0', 'g'), '(?i)nan|inf|,\s*[\]}]')
        THEN body::JSON END AS doc
    FROM unsubscribe_requests
), chosen AS (
    SELECT *,
        CASE WHEN path_parameters['messageId'] <> '' THEN 'path_parameter'
            WHEN raw_path <> '' THEN 'raw_path'
            WHEN query_parameters['messageId'] <> '' THEN 'query_parameter'
            WHEN body <> '' THEN 'body'
            WHEN message_id <> '' THEN 'direct' END AS carrier,
        list_reverse(json_extract(doc, '$.*'))[
            list_position(list_reverse(json_keys(doc)), 'messageId')] AS in_body
    FROM documents
)
SELECT request_id, carrier,
    nullif(CASE carrier
        WHEN 'path_parameter' THEN path_parameters['messageId']
        WHEN 'raw_path' THEN regexp_extract(
            raw_path, '(?i)/unsubscribe/([^\n\r\x{2028}\x{2029}]*)$', 1)
        WHEN 'query_parameter' THEN query_parameters['messageId']
        WHEN 'direct' THEN message_id
        WHEN 'body' THEN CASE WHEN json_type(in_body) = 'VARCHAR'
            OR try_cast(in_body AS DOUBLE) IS DISTINCT FROM 0 THEN in_body ->> '$' END
    END, '') AS requested_id,
    coalesce(carrier = 'body' AND (doc IS NULL OR json_type(doc) = 'NULL'), false) AS bad_body,
    coalesce(carrier = 'body' AND json_type(in_body) = 'ARRAY', false) AS in_array
FROM chosen
