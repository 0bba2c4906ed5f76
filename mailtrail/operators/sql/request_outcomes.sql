-- uses: validated_ids, known_requests, repeated_requests
SELECT request_id, v.valid_id AS message_id,
    CASE WHEN bad_body THEN 'bad_body' WHEN id_state <> 'valid' THEN id_state || '_id'
        WHEN NOT known THEN 'not_found' WHEN repeated THEN 'already_unsubscribed'
        ELSE 'unsubscribed' END AS outcome,
    CASE WHEN bad_body THEN 500 WHEN id_state <> 'valid' THEN 400
        WHEN NOT known THEN 404 WHEN repeated THEN 409 ELSE 200 END AS status_code
FROM validated_ids v JOIN known_requests USING (request_id)
JOIN repeated_requests USING (request_id)
