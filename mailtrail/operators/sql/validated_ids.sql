-- uses: carried_ids
SELECT request_id, received_at, bad_body,
    CASE WHEN requested_id IS NULL THEN 'missing'
        WHEN regexp_full_match(lower(requested_id),
            '[0-9a-f]{8}-[0-9a-f]{4}-[1-5][0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}') THEN 'valid'
        WHEN in_array AND regexp_full_match(lower(requested_id),
            '\[+"[0-9a-f]{8}-[0-9a-f]{4}-[1-5][0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}"\]+')
            THEN 'wrapped'
        ELSE 'invalid' END AS id_state,
    CASE WHEN id_state = 'valid' THEN lower(requested_id) END AS valid_id
FROM carried_ids JOIN unsubscribe_requests USING (request_id)
