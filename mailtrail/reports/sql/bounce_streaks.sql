-- uses: email_facts
WITH numbered AS (
    SELECT user_id, id, created_at, 7 IN seen AS is_bounced,
        row_number() OVER (PARTITION BY user_id ORDER BY created_at, id) AS place,
        row_number() OVER (PARTITION BY user_id, 7 IN seen ORDER BY created_at, id) AS among_alike,
        count(*) OVER (PARTITION BY user_id) AS last_place
    FROM email_facts
    WHERE user_id IS NOT NULL AND created_at IS NOT NULL AND seen && [4, 7, 8, 9]
)
SELECT user_id, arg_min(id, place) AS first_id, count(*) AS bounces, min(created_at) AS started_at,
    max(created_at) AS ended_at, bool_or(place = last_place) AS ongoing
FROM numbered WHERE is_bounced
GROUP BY user_id, place - among_alike HAVING count(*) >= 2
