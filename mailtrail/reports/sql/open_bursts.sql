WITH engagements AS (
    SELECT DISTINCT provider_email_id, status_id, webhook_received_at FROM email_events
    WHERE status_id IN (8, 9) AND provider_email_id IS NOT NULL AND webhook_received_at IS NOT NULL
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY provider_email_id ORDER BY epoch_us(webhook_received_at)
        RANGE BETWEEN CURRENT ROW AND 59999999 FOLLOWING) AS burst
    FROM engagements
)
SELECT provider_email_id, max(burst) AS peak,
    first(webhook_received_at ORDER BY burst DESC, webhook_received_at) AS peak_start,
    count(*) AS engagements, count(*) FILTER (status_id = 8) AS clicks
FROM counted GROUP BY provider_email_id HAVING peak >= 5
