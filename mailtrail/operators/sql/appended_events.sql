-- uses: judged_messages
SELECT provider_email_id, status_id, webhook_received_at,
    TIMESTAMPTZ '2024-02-01' AS created_at, TIMESTAMPTZ '2024-02-01' AS updated_at, record_id
FROM judged_messages WHERE origin = 'feed' AND reason IS NULL
