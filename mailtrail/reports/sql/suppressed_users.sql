WITH signals AS (
    SELECT id, user_id, if(e.status_id = 6, 'complained', 'bounced') AS signal,
        webhook_received_at AS signalled_at
    FROM email_queue JOIN email_events e USING (provider_email_id) WHERE e.status_id IN (6, 7)
    UNION ALL
    SELECT id, user_id, 'unsubscribed', u.created_at
    FROM email_queue q JOIN unsubscribes u ON lower(u.message_id) = lower(q.message_id)
)
SELECT user_id,
    arg_min(signal, list_position(['complained', 'unsubscribed', 'bounced'], signal)) AS reason,
    min(signalled_at) AS suppressed_since, count(DISTINCT id) AS emails
FROM signals WHERE user_id IS NOT NULL GROUP BY user_id
