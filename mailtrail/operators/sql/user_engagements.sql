-- Every distinct open and click with its user.
SELECT DISTINCT user_id, provider_email_id, e.status_id, webhook_received_at
FROM email_events e JOIN email_queue USING (provider_email_id)
WHERE e.status_id IN (8, 9) AND webhook_received_at IS NOT NULL AND user_id IS NOT NULL
