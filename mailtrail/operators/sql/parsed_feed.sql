-- uses: judged_messages
SELECT record_id, provider_email_id, event_type, webhook_received_at, reason
FROM judged_messages WHERE origin = 'feed'
