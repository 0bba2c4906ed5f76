SELECT e.*, priority
FROM email_events e
JOIN (VALUES (6, 1), (7, 1), (8, 2), (9, 3), (4, 4), (5, 5)) ranks(status_id, priority)
    USING (status_id)
