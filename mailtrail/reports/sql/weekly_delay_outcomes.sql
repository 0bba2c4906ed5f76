WITH delays AS (
    SELECT provider_email_id, min(webhook_received_at) AS began,
        count(DISTINCT webhook_received_at) AS notices
    FROM email_events
    WHERE status_id = 5 AND provider_email_id IS NOT NULL AND webhook_received_at IS NOT NULL
    GROUP BY ALL
), ended AS (
    SELECT began, notices, status_id, (epoch_us(webhook_received_at) - epoch_us(began)) / 1e6
        AS took
    FROM delays d LEFT JOIN email_events e ON e.provider_email_id = d.provider_email_id
        AND status_id IN (4, 7) AND webhook_received_at >= began
    QUALIFY row_number() OVER (
        PARTITION BY d.provider_email_id ORDER BY webhook_received_at, status_id DESC) = 1
)
SELECT date_trunc('week', began)::DATE AS week,
    CASE status_id WHEN 4 THEN 'delivered' WHEN 7 THEN 'bounced' ELSE 'unresolved' END AS outcome,
    count(*) AS emails, sum(notices)::BIGINT AS delay_notices,
    avg(took) AS mean_seconds, max(took) AS max_seconds
FROM ended GROUP BY ALL
