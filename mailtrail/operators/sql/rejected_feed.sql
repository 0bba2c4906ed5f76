-- uses: judged_messages
SELECT record_id, received_at, body, reason
FROM judged_messages WHERE origin = 'feed' AND reason IS NOT NULL
