WITH past AS (
    SELECT provider_email_id, status_id, webhook_received_at AS t FROM email_events
    WHERE webhook_received_at < TIMESTAMPTZ '2024-02-01'
), started AS (
    SELECT id, category_id, provider_email_id, min(t) AS began
    FROM email_queue JOIN past USING (provider_email_id)
    WHERE past.status_id = 4 AND category_id IS NOT NULL GROUP BY ALL
), subjects AS (
    SELECT id, category_id, min(t) IS NOT NULL AS was_opened,
        (epoch_us(coalesce(min(t), TIMESTAMPTZ '2024-02-01')) - epoch_us(began)) // 3600_000_000
            AS hours
    FROM started s LEFT JOIN past
        ON past.provider_email_id = s.provider_email_id AND status_id IN (8, 9) AND t >= began
    GROUP BY id, category_id, began
), steps AS (
    SELECT category_id, hours,
        (SELECT count(*) FROM subjects o WHERE o.category_id = s.category_id AND o.hours >= s.hours)
            AS at_risk,
        count(*) AS opened
    FROM subjects s WHERE was_opened GROUP BY category_id, hours
)
SELECT *, product(1 - opened / at_risk) OVER (PARTITION BY category_id ORDER BY hours) AS survival
FROM steps
