-- uses: email_facts
SELECT pressure, count(*) AS emails, count(*) FILTER (seen && [8, 9]) AS engaged,
    count(*) FILTER (6 IN seen) AS complained, count(unsubscribed_at) AS unsubscribed,
    engaged / emails AS engagement_rate, unsubscribed / emails AS unsubscribe_rate
FROM (
    SELECT *, least(10, count(*) OVER (PARTITION BY user_id ORDER BY created_at
        RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND CURRENT ROW EXCLUDE GROUP))::INT AS pressure
    FROM email_facts
    WHERE user_id IS NOT NULL AND provider_email_id IS NOT NULL AND created_at IS NOT NULL)
GROUP BY pressure
