-- uses: best_events
SELECT id, q.status_id,
    CASE WHEN q.status_id IN (6, 7, 8, 9) THEN 'final_status'
        WHEN q.status_id IN (2, 3, 4, 5, 10, 11)
            AND (q.created_at IS NULL OR q.created_at < TIMESTAMPTZ '2023-08-01') THEN 'too_old'
    END AS reason,
    best.status_id AS best_status_id, webhook_received_at AS best_event_at
FROM email_queue q JOIN best_events best USING (provider_email_id)
WHERE reason IS NOT NULL AND q.status_id NOT IN (6, 7)
    AND priority < coalesce(list_position([8, 9, 4, 5], q.status_id) + 1, 6)
