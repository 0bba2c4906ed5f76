-- The queue after one run, with the changed rows flagged.
-- uses: pending_changes
SELECT email.* REPLACE (
        coalesce(new_status_id, status_id) AS status_id,
        if(queue_id IS NULL, email.last_email_sent_at, c.last_email_sent_at) AS last_email_sent_at,
        if(queue_id IS NULL, updated_at, TIMESTAMPTZ '2024-02-01') AS updated_at),
    queue_id IS NOT NULL AS changed
FROM email_queue email LEFT JOIN pending_changes c ON queue_id = id
