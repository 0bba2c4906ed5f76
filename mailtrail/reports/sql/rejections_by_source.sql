-- uses: judged_callbacks
WITH sourced AS (
    SELECT received_at, outcome,
        coalesce(nullif(trim(split_part(forwarded_for, ',', 1), ' '), ''), 'unknown')
            AS source_address
    FROM judged_callbacks
), hourly AS (
    SELECT *, count(*) FILTER (outcome = 'invalid_signature')
        OVER (PARTITION BY source_address, date_trunc('hour', received_at)) AS hour_invalid
    FROM sourced
)
SELECT received_at::DATE AS day, source_address, count(*) AS deliveries,
    count(*) FILTER (outcome = 'accepted') AS accepted,
    count(*) FILTER (outcome = 'invalid_signature') AS invalid_signature,
    count(*) FILTER (outcome = 'unusable_payload') AS unusable_payload,
    max(hour_invalid) AS peak_hour_invalid
FROM hourly GROUP BY ALL
