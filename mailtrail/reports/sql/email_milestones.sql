-- uses: email_facts
SELECT id,
    min(webhook_received_at) FILTER (e.status_id = 5) AS delayed_at,
    min(webhook_received_at) FILTER (e.status_id = 4) AS delivered_at,
    min(webhook_received_at) FILTER (e.status_id = 9) AS opened_at,
    min(webhook_received_at) FILTER (e.status_id = 8) AS clicked_at,
    min(webhook_received_at) FILTER (e.status_id = 7) AS bounced_at,
    min(webhook_received_at) FILTER (e.status_id = 6) AS complained_at,
    count(DISTINCT webhook_received_at) FILTER (e.status_id = 9) AS opens,
    count(DISTINCT webhook_received_at) FILTER (e.status_id = 8) AS clicks,
    unsubscribed_at
FROM email_facts LEFT JOIN email_events e USING (provider_email_id)
GROUP BY ALL
