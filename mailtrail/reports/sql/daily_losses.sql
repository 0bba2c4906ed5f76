-- uses: judged_messages
WITH expected AS (
    SELECT DISTINCT provider_email_id, status_id, webhook_received_at
    FROM judged_messages WHERE origin = 'intake' AND reason IS NULL
), unlogged AS (
    FROM expected EXCEPT SELECT provider_email_id, status_id, webhook_received_at FROM email_events
), gone AS (
    FROM unlogged EXCEPT SELECT provider_email_id, status_id, webhook_received_at
    FROM judged_messages WHERE origin = 'feed' AND reason IS NULL
), counted AS (
    SELECT webhook_received_at::DATE AS event_day, count(*) FILTER (step = 1) AS n_expected,
        count(*) FILTER (step = 2) AS n_unlogged, count(*) FILTER (step = 3) AS lost
    FROM (SELECT *, 1 AS step FROM expected
        UNION ALL SELECT *, 2 FROM unlogged UNION ALL SELECT *, 3 FROM gone)
    GROUP BY ALL
)
SELECT event_day, n_expected AS expected, n_expected - n_unlogged AS logged,
    n_unlogged - lost AS queued_only, lost, lost / n_expected AS loss_rate
FROM counted
