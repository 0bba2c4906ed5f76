-- uses: appended_events
SELECT provider_email_id, status_id, webhook_received_at FROM appended_events
