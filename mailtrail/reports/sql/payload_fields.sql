-- uses: judged_callbacks
WITH RECURSIVE used AS (
    SELECT delivery_id, received_at, doc,
        CASE WHEN json_type(kind) = 'VARCHAR' THEN kind ->> '$' END AS payload_type,
        count(*) OVER (PARTITION BY payload_type) AS of_type
    FROM judged_callbacks WHERE verdict = 'valid'
), nodes(delivery_id, path, value) AS (
    SELECT delivery_id, '$', doc FROM used
    UNION ALL
    SELECT delivery_id, path || child.step, child.value
    FROM (SELECT delivery_id, path, unnest(CASE json_type(value)
        WHEN 'ARRAY' THEN [{step: '[]', value: v} FOR v IN json_extract(value, '$[*]')]
        WHEN 'OBJECT' THEN [{step: '.' || k, value: list_reverse(json_extract(value, '$.*'))[
            list_position(list_reverse(json_keys(value)), k)]} FOR k IN json_keys(value)]
        END) AS child FROM nodes)
), typed AS (
    SELECT DISTINCT delivery_id, path, CASE coalesce(json_type(value), 'NULL')
        WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
        WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type
    FROM nodes
)
SELECT payload_type, path, json_type, count(*) AS deliveries, count(*) / max(of_type) AS share,
    min(received_at) AS first_seen_at, max(received_at) AS last_seen_at
FROM typed JOIN used USING (delivery_id)
GROUP BY ALL
