-- An event takes effect if nothing stored by then has a better priority.
-- uses: ranked_events
WITH moments AS (
    SELECT * FROM ranked_events WHERE provider_email_id IS NOT NULL AND created_at IS NOT NULL
    QUALIFY priority = min(priority) OVER (PARTITION BY provider_email_id ORDER BY created_at)
        AND row_number() OVER (PARTITION BY provider_email_id, created_at
            ORDER BY priority, webhook_received_at DESC NULLS LAST, status_id DESC) = 1
), changes AS (
    SELECT * FROM moments
    QUALIFY status_id IS DISTINCT FROM
        lag(status_id) OVER (PARTITION BY provider_email_id ORDER BY created_at)
)
SELECT provider_email_id, (row_number() OVER life)::INT AS version, status_id,
    created_at AS valid_from, lead(created_at) OVER life AS valid_to
FROM changes WINDOW life AS (PARTITION BY provider_email_id ORDER BY created_at)
