-- uses: judged_messages
SELECT provider_email_id, status_id, webhook_received_at
FROM judged_messages WHERE origin = 'intake' AND reason IS NULL
