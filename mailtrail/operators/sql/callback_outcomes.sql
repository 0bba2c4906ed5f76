-- uses: judged_callbacks
SELECT delivery_id, outcome, status_code FROM judged_callbacks
