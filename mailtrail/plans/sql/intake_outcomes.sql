-- uses: judged_callbacks
SELECT delivery_id, outcome, status_code,
    if(outcome = 'accepted', provider_email_id, NULL) AS provider_email_id,
    if(outcome = 'accepted', event_time_text, NULL) AS event_time_text,
    if(outcome = 'accepted', event_type, NULL) AS event_type
FROM judged_callbacks
