WITH users AS (
    SELECT DISTINCT user_id FROM erasure_requests WHERE user_id IS NOT NULL
), emails AS (
    FROM email_queue SEMI JOIN users USING (user_id)
), links(table_name, link, user_id) AS (
    SELECT 'email_queue', user_id, user_id FROM users
    UNION SELECT 'campaign_members', user_id, user_id FROM users
    UNION SELECT 'email_events', provider_email_id, user_id FROM emails
    UNION SELECT 'unsubscribes', lower(message_id), user_id FROM emails
), stored(table_name, link) AS (
    SELECT 'email_queue', user_id FROM email_queue
    UNION ALL SELECT 'campaign_members', user_id FROM campaign_members
    UNION ALL SELECT 'email_events', provider_email_id FROM email_events
    UNION ALL SELECT 'unsubscribes', lower(message_id) FROM unsubscribes
), owned AS (
    SELECT user_id, table_name, true AS is_row FROM stored LEFT JOIN links USING (table_name, link)
    UNION ALL
    SELECT user_id, unnest(['email_queue', 'campaign_members', 'email_events', 'unsubscribes']), NULL
    FROM (FROM users UNION ALL SELECT NULL)
)
SELECT user_id, table_name, count(is_row) AS rows_before,
    if(user_id IS NULL, rows_before, 0) AS rows_after
FROM owned
GROUP BY user_id, table_name
