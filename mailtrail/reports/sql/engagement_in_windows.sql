-- uses: user_engagements
SELECT id, m.user_id, count(*) FILTER (status_id = 9) AS opens,
    count(*) FILTER (status_id = 8) AS clicks, min(webhook_received_at) AS first_engaged_at
FROM campaign_members m LEFT JOIN user_engagements e ON e.user_id = m.user_id
    AND webhook_received_at >= bonus_start_at AND webhook_received_at < bonus_expires_at
WHERE m.user_id IS NOT NULL AND bonus_start_at IS NOT NULL AND bonus_expires_at IS NOT NULL
GROUP BY ALL
