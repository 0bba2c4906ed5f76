WITH outcomes AS (
    SELECT DISTINCT provider_email_id, status_id, webhook_received_at FROM email_events
    WHERE status_id IN (4, 7) AND provider_email_id IS NOT NULL AND webhook_received_at IS NOT NULL
), counted AS (
    SELECT date_trunc('hour', webhook_received_at) - to_hours(back) AS window_start,
        count(*) FILTER (status_id = 4) AS delivered, count(*) FILTER (status_id = 7) AS bounced
    FROM (SELECT *, unnest(range(6)) AS back FROM outcomes) GROUP BY ALL
)
SELECT *, bounced / (delivered + bounced) AS bounce_share,
    delivered + bounced >= 10 AND bounced * 10 > delivered + bounced AS alert
FROM counted
