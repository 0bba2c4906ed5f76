-- uses: judged_callbacks
SELECT delivery_id, provider_email_id, event_time_text, event_type FROM judged_callbacks
