-- uses: judged_callbacks
WITH RECURSIVE holdings AS (
    SELECT DISTINCT user_id, lower(trim(recipient ->> '$', ' ')) AS address
    FROM (
        SELECT provider_email_id, unnest(json_extract(data, '$.to[*]')) AS recipient
        FROM judged_callbacks WHERE outcome = 'accepted' AND json_type(email_id) = 'VARCHAR')
    JOIN email_queue USING (provider_email_id)
    WHERE user_id IS NOT NULL AND json_type(recipient) = 'VARCHAR' AND contains(address, '@')
), links AS (
    SELECT DISTINCT a.user_id AS one, b.user_id AS other
    FROM holdings a JOIN holdings b USING (address)
), reached AS (
    SELECT DISTINCT user_id, user_id AS one FROM email_queue WHERE user_id IS NOT NULL
    UNION
    SELECT user_id, other FROM reached JOIN links USING (one)
), grouped AS (
    SELECT user_id, min(one) AS group_id FROM reached GROUP BY user_id
)
SELECT * FROM grouped JOIN (
    SELECT group_id, count(DISTINCT user_id) AS group_users, count(DISTINCT address)
        AS group_addresses
    FROM grouped LEFT JOIN holdings USING (user_id) GROUP BY group_id) USING (group_id)
