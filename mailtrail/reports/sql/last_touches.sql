WITH linked AS (
    SELECT u.message_id, u.created_at AS opted_out_at, id AS linked_id, user_id
    FROM unsubscribes u LEFT JOIN email_queue q ON lower(q.message_id) = lower(u.message_id)
    QUALIFY row_number() OVER (PARTITION BY u.message_id ORDER BY id) = 1
)
SELECT l.message_id, linked_id, l.user_id,
    first(id ORDER BY created_at DESC, id DESC) AS last_id,
    first(category_id ORDER BY created_at DESC, id DESC) AS last_category_id,
    count(*) FILTER (created_at >= opted_out_at - INTERVAL 30 DAY) AS emails_30d
FROM linked l LEFT JOIN email_queue q
    ON q.user_id = l.user_id AND provider_email_id IS NOT NULL AND created_at <= opted_out_at
GROUP BY ALL
