-- uses: open_emails, best_events
SELECT id AS queue_id, email.status_id AS current_status_id, best.status_id AS new_status_id,
    best.webhook_received_at AS last_email_sent_at
FROM open_emails email JOIN best_events best USING (provider_email_id)
WHERE best.status_id <> email.status_id
