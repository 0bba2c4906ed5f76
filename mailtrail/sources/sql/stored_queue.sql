-- The outbound queue as it is.
SELECT * FROM email_queue
