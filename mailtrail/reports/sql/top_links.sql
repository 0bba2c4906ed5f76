-- uses: judged_callbacks
WITH clicked AS (
    SELECT DISTINCT category_id, provider_email_id, event_time_text,
        split_part(split_part(data ->> '$.click.link', '?', 1), '#', 1) AS link
    FROM judged_callbacks JOIN email_queue USING (provider_email_id)
    WHERE outcome = 'accepted' AND event_type = 'clicked' AND json_type(email_id) = 'VARCHAR'
        AND json_type(data, '$.click.link') = 'VARCHAR' AND category_id IS NOT NULL
), counted AS (
    SELECT category_id, link, count(DISTINCT provider_email_id) AS emails, count(*) AS clicks
    FROM clicked WHERE link <> '' GROUP BY ALL
)
SELECT category_id,
    (row_number() OVER (PARTITION BY category_id ORDER BY emails DESC, clicks DESC, link))::INT
        AS position,
    link, emails, clicks
FROM counted QUALIFY position <= 10
