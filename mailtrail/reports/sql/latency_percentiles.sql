WITH latencies AS (
    SELECT id, category_id,
        CASE e.status_id WHEN 4 THEN 'delivered' WHEN 9 THEN 'opened' ELSE 'clicked' END AS stage,
        min(epoch_us(webhook_received_at) - epoch_us(q.created_at)) / 1e6 AS latency
    FROM email_queue q JOIN email_events e USING (provider_email_id)
    WHERE e.status_id IN (4, 8, 9) AND webhook_received_at >= q.created_at
    GROUP BY ALL
), listed AS (
    SELECT category_id, stage, count(*) AS emails, list(latency ORDER BY latency) AS sorted
    FROM latencies GROUP BY ALL
)
SELECT category_id, stage, emails, sorted[(50 * emails + 99) // 100] AS p50_seconds,
    sorted[(90 * emails + 99) // 100] AS p90_seconds,
    sorted[(99 * emails + 99) // 100] AS p99_seconds
FROM listed
