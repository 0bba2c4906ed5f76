SELECT id,
    CASE WHEN q.provider_email_id IS NULL THEN 'never_sent'
        WHEN count(e.provider_email_id) = 0 THEN 'no_events'
        WHEN bool_or(e.status_id = 5) THEN 'delayed' ELSE 'no_outcome' END AS cause,
    (epoch_us(TIMESTAMPTZ '2024-02-01') - epoch_us(q.created_at)) // 3600_000_000 AS age_hours,
    max(webhook_received_at) AS last_event_at,
    q.created_at < TIMESTAMPTZ '2023-08-01' AS past_lookback
FROM email_queue q LEFT JOIN email_events e ON e.provider_email_id = q.provider_email_id
WHERE q.status_id IN (2, 3, 5, 10, 11) AND q.created_at <= TIMESTAMPTZ '2024-01-31'
GROUP BY id, q.provider_email_id, q.created_at
HAVING count(*) FILTER (e.status_id IN (4, 6, 7, 8, 9)) = 0
