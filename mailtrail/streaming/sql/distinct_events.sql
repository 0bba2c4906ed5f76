-- uses: valid_feed
SELECT DISTINCT provider_email_id, event_type, webhook_received_at FROM valid_feed
