-- uses: suppressed_users
SELECT id, user_id, category_id, reason, suppressed_since
FROM email_queue JOIN suppressed_users USING (user_id)
WHERE provider_email_id IS NULL AND status_id IN (2, 3, 4, 5, 10, 11)
