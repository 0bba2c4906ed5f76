WITH windows AS (
    SELECT id, user_id, bonus_start_at::DATE AS first_day,
        (bonus_expires_at - INTERVAL 1 MICROSECOND)::DATE AS last_day
    FROM campaign_members WHERE bonus_start_at < bonus_expires_at
), days AS (
    SELECT unnest(generate_series(min(first_day), max(last_day), INTERVAL 1 DAY))::DATE AS day
    FROM windows
)
SELECT day, count(id) AS active_windows, count(DISTINCT user_id) AS active_users,
    count(*) FILTER (day = first_day) AS starting, count(*) FILTER (day = last_day) AS ending
FROM days LEFT JOIN windows ON day BETWEEN first_day AND last_day
GROUP BY day
