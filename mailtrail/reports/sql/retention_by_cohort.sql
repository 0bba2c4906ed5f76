WITH emails AS (
    SELECT user_id, provider_email_id, date_trunc('month', created_at)::DATE AS month
    FROM email_queue
    WHERE user_id IS NOT NULL AND provider_email_id IS NOT NULL AND created_at IS NOT NULL
), grid AS (
    SELECT user_id, cohort_month,
        unnest(range(date_diff('month', cohort_month, (SELECT max(month) FROM emails)) + 1))::INT
            AS month_offset
    FROM (SELECT user_id, min(month) AS cohort_month FROM emails GROUP BY user_id)
), active AS (
    SELECT DISTINCT user_id, date_trunc('month', webhook_received_at)::DATE AS active_in
    FROM emails JOIN email_events USING (provider_email_id) WHERE status_id IN (8, 9)
)
SELECT cohort_month, month_offset, count(*) AS cohort_users, count(active_in) AS active_users,
    active_users / cohort_users AS retention
FROM grid LEFT JOIN active
    ON active.user_id = grid.user_id AND active_in = cohort_month + to_months(month_offset)
GROUP BY cohort_month, month_offset
