-- uses: ranked_events
SELECT provider_email_id, status_id, priority, webhook_received_at, created_at,
    count(*) OVER (PARTITION BY provider_email_id) AS ranked_events
FROM ranked_events
WHERE provider_email_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY provider_email_id ORDER BY priority,
    created_at DESC NULLS FIRST, webhook_received_at DESC NULLS LAST, status_id DESC) = 1
