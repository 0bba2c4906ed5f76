SELECT id, q.provider_email_id, q.created_at + INTERVAL 1 HOUR AS deadline,
    count(*) FILTER (e.status_id = 5) > 0 AS delay_reported
FROM email_queue q
LEFT JOIN email_events e ON e.provider_email_id = q.provider_email_id
    AND webhook_received_at BETWEEN q.created_at AND q.created_at + INTERVAL 1 HOUR
WHERE q.provider_email_id IS NOT NULL AND deadline <= TIMESTAMPTZ '2024-02-01'
GROUP BY id, q.provider_email_id, deadline
HAVING count(*) FILTER (e.status_id IN (4, 6, 7, 8, 9)) = 0
