-- uses: flagged_queue
SELECT id, status_id, last_email_sent_at, updated_at
FROM flagged_queue
WHERE changed AND provider_email_id IN (
    SELECT provider_email_id FROM email_events WHERE updated_at > TIMESTAMPTZ '2024-01-25')
