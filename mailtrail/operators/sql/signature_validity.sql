-- uses: verified_callbacks
SELECT delivery_id, verdict = 'valid' AS signature_valid FROM verified_callbacks
