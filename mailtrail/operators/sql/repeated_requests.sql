-- uses: validated_ids
SELECT request_id, valid_id,
    valid_id IS NOT NULL AND (
        EXISTS (FROM unsubscribes WHERE lower(message_id) = valid_id)
        OR row_number() OVER (PARTITION BY valid_id ORDER BY received_at, request_id) > 1
    ) AS repeated
FROM validated_ids
