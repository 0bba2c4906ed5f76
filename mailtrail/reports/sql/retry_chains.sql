-- uses: signing_headers
SELECT webhook_id, count(*) AS attempts, min(received_at) AS first_received_at,
    max(received_at) AS last_received_at, max(gap) // 1000000 AS longest_gap_seconds,
    count(DISTINCT body) AS bodies,
    count(signatures) - count(DISTINCT signatures) AS reused_signatures
FROM (
    SELECT *, epoch_us(received_at)
        - lag(epoch_us(received_at)) OVER (PARTITION BY webhook_id ORDER BY received_at) AS gap
    FROM signing_headers WHERE webhook_id IS NOT NULL)
GROUP BY webhook_id HAVING count(*) >= 2
