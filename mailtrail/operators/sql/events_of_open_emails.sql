-- uses: open_emails
SELECT * FROM email_events SEMI JOIN open_emails USING (provider_email_id)
