-- uses: open_emails
SELECT * FROM open_emails ORDER BY id LIMIT 10000
