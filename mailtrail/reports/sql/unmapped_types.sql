-- uses: judged_messages
SELECT event_type, count(*) AS messages, count(DISTINCT provider_email_id) AS emails,
    min(received_at) AS first_received_at, max(received_at) AS last_received_at,
    (SELECT min(id) FROM email_statuses
        WHERE status = regexp_replace(lower(trim(event_type, ' ')), '^email\.', ''))
        AS suggested_status_id
FROM judged_messages
WHERE origin = 'feed' AND reason IS NULL AND status_id IS NULL
GROUP BY event_type
