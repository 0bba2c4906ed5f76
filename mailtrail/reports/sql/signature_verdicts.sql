-- uses: verified_callbacks
SELECT delivery_id, webhook_id, age_seconds, verdict FROM verified_callbacks
