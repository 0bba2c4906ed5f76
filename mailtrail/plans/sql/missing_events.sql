-- uses: judged_messages
SELECT provider_email_id, status_id, webhook_received_at, count(*) AS messages,
    min(received_at) AS first_received_at
FROM judged_messages m
WHERE origin <> 'intake' AND reason IS NULL AND NOT EXISTS (
    FROM email_events e WHERE e.provider_email_id = m.provider_email_id
        AND e.status_id IS NOT DISTINCT FROM m.status_id
        AND e.webhook_received_at = m.webhook_received_at)
GROUP BY ALL
