SELECT user_id, min(last_email_sent_at) AS sent_at
FROM email_queue
WHERE category_id = 43 AND status_id IN (4, 6, 7, 8, 9)
    AND user_id IN (SELECT user_id FROM campaign_members WHERE email_sent_at IS NULL)
GROUP BY user_id
