-- uses: user_engagements
WITH first_reads AS (
    SELECT user_id, provider_email_id, hour(min(webhook_received_at))::INT AS read_hour
    FROM user_engagements GROUP BY user_id, provider_email_id
), users AS (
    SELECT user_id, count(read_hour) AS read_emails
    FROM (SELECT DISTINCT user_id FROM email_queue WHERE user_id IS NOT NULL)
    LEFT JOIN first_reads USING (user_id) GROUP BY user_id
)
SELECT *,
    if(read_emails >= 3,
        (SELECT read_hour FROM first_reads r WHERE r.user_id = users.user_id
            GROUP BY read_hour ORDER BY count(*) DESC, read_hour LIMIT 1),
        (SELECT read_hour FROM first_reads
            GROUP BY read_hour ORDER BY count(*) DESC, read_hour LIMIT 1)) AS send_hour,
    if(read_emails >= 3, 'user', 'overall') AS basis
FROM users
