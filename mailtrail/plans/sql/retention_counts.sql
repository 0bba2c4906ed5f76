-- uses: open_emails
SELECT destination, date_trunc('month', created_at)::DATE AS stored_month, count(*) AS events,
    count(DISTINCT provider_email_id) AS emails
FROM (
    SELECT *, if(created_at IS NULL OR created_at >= TIMESTAMPTZ '2023-08-01'
        OR provider_email_id IN (SELECT provider_email_id FROM open_emails), 'live', 'archive')
        AS destination
    FROM email_events)
GROUP BY ALL
