-- Thirty-one reconciliation runs, each on the queue that the one before it left.
-- uses: ranked_events
WITH RECURSIVE best_by_night AS (
    SELECT provider_email_id, night, status_id AS best, webhook_received_at
    FROM ranked_events
    JOIN generate_series(TIMESTAMPTZ '2024-01-02', TIMESTAMPTZ '2024-02-01', INTERVAL 1 DAY)
        n(night)
        ON created_at < night
    QUALIFY row_number() OVER (PARTITION BY provider_email_id, night ORDER BY priority,
        created_at DESC, webhook_received_at DESC NULLS LAST, status_id DESC) = 1
), states AS (
    SELECT TIMESTAMPTZ '2024-01-02' AS night, id, provider_email_id, created_at, status_id,
        last_email_sent_at, updated_at, 0 AS changes
    FROM email_queue
    UNION ALL
    SELECT night + INTERVAL 1 DAY, id, provider_email_id, created_at, if(moves, best, status_id),
        if(moves, webhook_received_at, last_email_sent_at), if(moves, night, updated_at),
        if(moves, changes + 1, changes)
    FROM (
        SELECT *, status_id IN (2, 3, 4, 5, 10, 11) AND created_at >= night - INTERVAL 6 MONTH
            AND best <> status_id AS moves
        FROM states LEFT JOIN best_by_night USING (provider_email_id, night))
    WHERE night <= TIMESTAMPTZ '2024-02-01'
)
SELECT id, status_id, last_email_sent_at, updated_at, changes
FROM states WHERE night = TIMESTAMPTZ '2024-02-02' AND changes > 0
