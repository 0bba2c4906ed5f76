-- uses: pending_changes
SELECT created_at::DATE AS created_day, count(*) AS changes,
    count(*) FILTER (new_status_id IN (6, 7)) AS bounces_and_complaints,
    count(*) FILTER (category_id = 43 AND new_status_id <> 5) AS campaign_emails,
    (sum(count(*)) OVER (ORDER BY created_day))::BIGINT AS lost_by_then
FROM pending_changes JOIN email_queue ON id = queue_id
GROUP BY created_day
