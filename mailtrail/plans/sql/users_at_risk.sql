-- uses: user_engagements, email_facts
WITH last AS (
    SELECT user_id, max(webhook_received_at) AS last_engaged_at FROM user_engagements GROUP BY ALL
)
SELECT user_id, last_engaged_at,
    count(provider_email_id) FILTER (created_at > last_engaged_at) AS ignored_emails
FROM last JOIN email_facts USING (user_id) ANTI JOIN campaign_members USING (user_id)
WHERE last_engaged_at < TIMESTAMPTZ '2024-02-01' - INTERVAL 90 DAY
GROUP BY user_id, last_engaged_at
HAVING ignored_emails >= 2 AND count(unsubscribed_at) = 0
