SELECT provider_email_id, status_id, webhook_received_at,
    date_trunc('month', webhook_received_at)::DATE AS event_month, count(*) AS copies,
    min(created_at) AS first_created_at, max(created_at) AS last_created_at
FROM email_events GROUP BY ALL
