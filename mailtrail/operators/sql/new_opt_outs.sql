-- uses: request_outcomes
SELECT message_id, TIMESTAMPTZ '2024-02-01' AS created_at, TIMESTAMPTZ '2024-02-01' AS updated_at
FROM request_outcomes WHERE outcome = 'unsubscribed'
