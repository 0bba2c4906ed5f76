-- uses: validated_ids
SELECT request_id, valid_id,
    EXISTS (FROM email_queue WHERE lower(message_id) = valid_id) AS known
FROM validated_ids
