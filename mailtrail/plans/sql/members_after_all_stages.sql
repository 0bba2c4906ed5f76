-- uses: judged_messages, open_emails
WITH log AS (
    SELECT provider_email_id, status_id, webhook_received_at, created_at FROM email_events
    UNION ALL
    SELECT provider_email_id, status_id, webhook_received_at, TIMESTAMPTZ '2024-02-01'
    FROM judged_messages WHERE origin = 'intake' AND reason IS NULL
), best AS (
    SELECT * FROM log WHERE status_id BETWEEN 4 AND 9
    QUALIFY row_number() OVER (PARTITION BY provider_email_id
        ORDER BY list_position([8, 9, 4, 5], status_id) NULLS FIRST,
            created_at DESC NULLS FIRST, webhook_received_at DESC NULLS LAST, status_id DESC) = 1
), moved AS (
    SELECT id, user_id, category_id, best.status_id, webhook_received_at AS last_email_sent_at
    FROM open_emails email JOIN best USING (provider_email_id)
    WHERE best.status_id <> email.status_id
), sends AS (
    SELECT user_id, min(last_email_sent_at) AS sent_at
    FROM (FROM moved UNION ALL BY NAME FROM email_queue ANTI JOIN moved USING (id))
    WHERE category_id = 43 AND status_id IN (4, 6, 7, 8, 9)
    GROUP BY user_id
), stamped AS (
    SELECT id, user_id, sent_at AS email_sent_at, sent_at AS bonus_start_at,
        sent_at + INTERVAL 7 DAY AS bonus_expires_at, TIMESTAMPTZ '2024-02-01' AS updated_at
    FROM campaign_members m JOIN sends USING (user_id)
    WHERE m.email_sent_at IS NULL
)
SELECT * FROM stamped UNION ALL SELECT * FROM campaign_members ANTI JOIN stamped USING (id)
