-- uses: email_facts
SELECT id, user_id, category_id, opted_out_at,
    (epoch_us(created_at) - epoch_us(opted_out_at)) // 3600_000_000 AS hours_after,
    row_number() OVER (PARTITION BY user_id ORDER BY created_at, id) AS send_number
FROM (SELECT *, min(unsubscribed_at) OVER (PARTITION BY user_id) AS opted_out_at FROM email_facts)
WHERE user_id IS NOT NULL AND provider_email_id IS NOT NULL AND created_at > opted_out_at
