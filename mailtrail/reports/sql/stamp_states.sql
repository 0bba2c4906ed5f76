WITH counted AS (
    SELECT m.*, count(q.id) AS campaign_emails,
        count(*) FILTER (status_id IN (4, 6, 7, 8, 9)) AS qualifying_emails,
        count(DISTINCT last_email_sent_at) FILTER (status_id IN (4, 6, 7, 8, 9)) AS send_times
    FROM campaign_members m LEFT JOIN email_queue q ON q.user_id = m.user_id AND category_id = 43
    GROUP BY ALL
)
SELECT id,
    CASE WHEN user_id IS NULL THEN 'no_user'
        WHEN email_sent_at IS NULL THEN CASE WHEN campaign_emails = 0 THEN 'not_mailed'
            WHEN qualifying_emails = 0 THEN 'not_delivered'
            WHEN send_times = 0 THEN 'no_send_time' ELSE 'ready' END
        WHEN qualifying_emails = 0 THEN 'unsupported'
        WHEN bonus_start_at = email_sent_at AND bonus_expires_at = email_sent_at + INTERVAL 7 DAY
            THEN 'stamped'
        ELSE 'bad_window' END AS state,
    campaign_emails, qualifying_emails, send_times
FROM counted
