-- uses: email_facts
WITH emails AS (
    SELECT created_at::DATE AS sent_on, 7 IN seen AS is_bounced, 6 IN seen AS is_complained
    FROM email_facts WHERE provider_email_id IS NOT NULL AND created_at IS NOT NULL
), days AS (
    SELECT unnest(generate_series(min(sent_on), max(sent_on), INTERVAL 1 DAY))::DATE AS day
    FROM emails
)
SELECT day, count(*) FILTER (sent_on = day) AS sent,
    count(*) FILTER (sent_on = day AND is_bounced) AS bounced,
    count(*) FILTER (sent_on = day AND is_complained) AS complained,
    count(sent_on) AS sent_7d,
    count(*) FILTER (is_bounced) / nullif(sent_7d, 0) AS bounce_rate_7d,
    count(*) FILTER (is_complained) / nullif(sent_7d, 0) AS complaint_rate_7d
FROM days LEFT JOIN emails ON sent_on BETWEEN day - 6 AND day
GROUP BY day
