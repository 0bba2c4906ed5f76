-- One queue record per accepted callback. Absent fields are left out and explicit nulls stay.
-- uses: judged_callbacks
SELECT delivery_id::VARCHAR AS record_id, received_at,
    '{' || concat_ws(',',
        CASE WHEN json_exists(data, '$.email_id')
            THEN '"resendEmailId":' || coalesce(email_id::VARCHAR, 'null') END,
        CASE WHEN json_exists(data, '$.created_at')
            THEN '"webhookReceivedAt":' || coalesce(event_time::VARCHAR, 'null') END,
        '"eventType":' || to_json(event_type)::VARCHAR) || '}' AS body
FROM judged_callbacks
WHERE outcome = 'accepted'
