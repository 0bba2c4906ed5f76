WITH once AS (
    SELECT provider_email_id, status_id, epoch_us(webhook_received_at) AS t, min(created_at)
        AS stored
    FROM email_events
    WHERE provider_email_id IS NOT NULL AND status_id IS NOT NULL
        AND webhook_received_at IS NOT NULL
    GROUP BY ALL
), steps AS (
    SELECT provider_email_id, lag(status_id) OVER life AS from_status_id, status_id AS to_status_id,
        t - lag(t) OVER life AS took, stored < lag(stored) OVER life AS reversed
    FROM once WINDOW life AS (PARTITION BY provider_email_id ORDER BY t, status_id)
)
SELECT from_status_id, to_status_id, count(*) AS transitions,
    count(DISTINCT provider_email_id) AS emails, avg(took) / 1e6 AS mean_seconds,
    count(*) FILTER (reversed) AS out_of_order
FROM steps WHERE from_status_id IS NOT NULL GROUP BY ALL
