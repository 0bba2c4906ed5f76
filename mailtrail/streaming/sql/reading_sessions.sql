-- uses: user_engagements
WITH gaps AS (
    SELECT *, lag(webhook_received_at) OVER (PARTITION BY user_id ORDER BY webhook_received_at)
        + INTERVAL 30 MINUTE < webhook_received_at AS after_pause
    FROM user_engagements
), numbered AS (
    SELECT *, count(*) FILTER (after_pause)
        OVER (PARTITION BY user_id ORDER BY webhook_received_at) AS session
    FROM gaps
)
SELECT user_id, min(webhook_received_at) AS session_start, max(webhook_received_at) AS session_end,
    count(*) FILTER (status_id = 9) AS opens, count(*) FILTER (status_id = 8) AS clicks,
    count(DISTINCT provider_email_id) AS emails
FROM numbered GROUP BY user_id, session
