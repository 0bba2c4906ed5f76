-- uses: email_facts, user_engagements
WITH emails AS (
    SELECT * FROM email_facts WHERE user_id IS NOT NULL AND provider_email_id IS NOT NULL
), users AS (
    SELECT user_id, count(*) AS emails, count(*) FILTER (seen && [8, 9]) AS engaged,
        count(*) FILTER (8 IN seen) AS clicked
    FROM emails GROUP BY user_id
)
SELECT *,
    (SELECT max(webhook_received_at) FROM user_engagements e WHERE e.user_id = users.user_id)
        AS last_engaged_at,
    (SELECT category_id FROM emails e
        WHERE e.user_id = users.user_id AND category_id IS NOT NULL AND seen && [8, 9]
        GROUP BY category_id ORDER BY count(*) DESC, category_id LIMIT 1) AS favourite_category_id,
    (1 + 10 * (rank() OVER (ORDER BY engaged) - 1) // count(*) OVER ())::INT AS decile
FROM users
