-- uses: rejected_feed
SELECT record_id, body, reason, count(*) AS attempts,
    min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM rejected_feed GROUP BY ALL
