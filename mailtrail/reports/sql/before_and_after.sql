-- uses: email_facts
WITH treated AS (
    SELECT user_id, min(email_sent_at) AS t FROM campaign_members
    WHERE user_id IS NOT NULL AND email_sent_at IS NOT NULL GROUP BY user_id
), per_user AS (
    SELECT treated.user_id, t,
        count(*) FILTER (created_at < t) AS sent_before,
        count(*) FILTER (created_at < t AND seen && [8, 9]) AS read_before,
        count(*) FILTER (created_at >= t) AS sent_after,
        count(*) FILTER (created_at >= t AND seen && [8, 9]) AS read_after
    FROM treated LEFT JOIN email_facts q ON q.user_id = treated.user_id
        AND provider_email_id IS NOT NULL AND category_id IS DISTINCT FROM 43
        AND created_at >= t - INTERVAL 30 DAY AND created_at < t + INTERVAL 30 DAY
    GROUP BY ALL
)
SELECT date_trunc('month', t)::DATE AS cohort_month, count(*) AS users,
    sum(sent_before)::BIGINT AS emails_before, sum(read_before)::BIGINT AS engaged_before,
    sum(sent_after)::BIGINT AS emails_after, sum(read_after)::BIGINT AS engaged_after,
    count(*) FILTER (read_after > 0 AND read_before = 0) AS reactivated,
    engaged_before / nullif(emails_before, 0) AS rate_before,
    engaged_after / nullif(emails_after, 0) AS rate_after
FROM per_user GROUP BY cohort_month
