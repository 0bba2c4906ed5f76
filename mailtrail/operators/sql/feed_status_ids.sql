-- uses: judged_messages
SELECT record_id, event_type, status_id
FROM judged_messages WHERE origin = 'feed' AND reason IS NULL
