-- uses: judged_callbacks
SELECT domain, count(DISTINCT provider_email_id) AS emails,
    count(DISTINCT provider_email_id) FILTER (event_type = 'delivered') AS delivered,
    count(DISTINCT provider_email_id) FILTER (event_type = 'delivery_delayed') AS delayed,
    count(DISTINCT provider_email_id) FILTER (event_type = 'bounced') AS bounced,
    count(DISTINCT provider_email_id) FILTER (
        event_type = 'bounced' AND (data ->> '$.bounce.type') = 'Permanent') AS hard_bounced,
    count(DISTINCT provider_email_id) FILTER (event_type = 'complained') AS complained,
    bounced / emails AS bounce_rate
FROM (
    SELECT *, lower(trim(regexp_extract(data ->> '$.to[0]', '@([^@]*)$', 1), ' ')) AS domain
    FROM judged_callbacks
    WHERE outcome = 'accepted' AND json_type(email_id) = 'VARCHAR' AND provider_email_id <> ''
        AND json_type(data, '$.to[0]') = 'VARCHAR')
WHERE domain <> '' GROUP BY domain
