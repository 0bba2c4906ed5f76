-- Each queue row with the statuses among its events and the time of its opt-out.
SELECT q.*,
    coalesce((SELECT list(DISTINCT e.status_id) FROM email_events e
        WHERE e.provider_email_id = q.provider_email_id AND e.status_id IS NOT NULL), []) AS seen,
    (SELECT min(u.created_at) FROM unsubscribes u
        WHERE lower(u.message_id) = lower(q.message_id)) AS unsubscribed_at
FROM email_queue q
