SELECT 'queue_null_user' AS check_name, count(*) AS rows_checked,
    count(*) FILTER (user_id IS NULL) AS violations
FROM email_queue
UNION ALL
SELECT 'queue_unknown_status', count(*), count(*) - count(s.id)
FROM email_queue LEFT JOIN email_statuses s ON s.id = status_id
UNION ALL
SELECT 'queue_shared_provider_id', count(*), count(*) FILTER (uses > 1)
FROM (SELECT count(provider_email_id) OVER (PARTITION BY provider_email_id) AS uses
FROM email_queue)
UNION ALL
SELECT 'queue_shared_message_id', count(*), count(*) FILTER (uses > 1)
FROM (SELECT count(message_id) OVER (PARTITION BY lower(message_id)) AS uses FROM email_queue)
UNION ALL
SELECT 'events_incomplete', count(*),
    count(*) FILTER (provider_email_id IS NULL OR webhook_received_at IS NULL OR created_at IS NULL)
FROM email_events
UNION ALL
SELECT 'events_unknown_status', count(*), count(*) - count(s.id)
FROM email_events LEFT JOIN email_statuses s ON s.id = status_id
UNION ALL
SELECT 'events_from_future', count(*), count(*) FILTER (webhook_received_at > created_at)
FROM email_events
UNION ALL
SELECT 'members_shared_user', count(*), count(*) FILTER (uses > 1)
FROM (SELECT count(user_id) OVER (PARTITION BY user_id) AS uses FROM campaign_members)
UNION ALL
SELECT 'members_bad_window', count(*), count(email_sent_at) FILTER (
    bonus_start_at IS DISTINCT FROM email_sent_at
    OR bonus_expires_at IS DISTINCT FROM email_sent_at + INTERVAL 7 DAY)
FROM campaign_members
UNION ALL
SELECT 'opt_outs_unknown_message', count(*),
    count(*) FILTER (NOT EXISTS (FROM email_queue q
        WHERE lower(q.message_id) = lower(u.message_id)))
FROM unsubscribes u
