SELECT date_trunc('hour', webhook_received_at) AS hour_start, status_id, count(*) AS events,
    count(*) FILTER (created_at > webhook_received_at + INTERVAL 1 HOUR) AS late_events,
    max(created_at) AS last_stored_at
FROM email_events WHERE webhook_received_at IS NOT NULL GROUP BY ALL
