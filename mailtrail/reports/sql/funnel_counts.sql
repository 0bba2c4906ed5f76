-- uses: email_facts
SELECT ['month_category', 'month', 'category', 'total'][grouping(month, category_id) + 1] AS level,
    month, category_id, count(*) AS sent,
    count(*) FILTER (seen && [4, 8, 9]) AS delivered, count(*) FILTER (seen && [8, 9]) AS opened,
    count(*) FILTER (8 IN seen) AS clicked, count(*) FILTER (7 IN seen) AS bounced,
    count(unsubscribed_at) AS unsubscribed,
    opened / nullif(delivered, 0) AS open_rate, clicked / nullif(delivered, 0) AS click_rate
FROM (SELECT *, date_trunc('month', created_at)::DATE AS month FROM email_facts)
WHERE provider_email_id IS NOT NULL
GROUP BY CUBE (month, category_id) HAVING count(*) > 0
