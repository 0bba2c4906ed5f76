-- Only members matched without a send time match again in the second run.
-- uses: flagged_queue
WITH matched AS (
    SELECT m.id, min(q.last_email_sent_at) AS sent_at
    FROM campaign_members m JOIN flagged_queue q USING (user_id)
    WHERE m.email_sent_at IS NULL AND category_id = 43 AND status_id IN (4, 6, 7, 8, 9)
    GROUP BY m.id
), sizes(run, job, batch_size) AS (
    SELECT 1, 'status', count(*) FROM flagged_queue WHERE changed
    UNION ALL SELECT 1, 'campaign', count(*) FROM matched
    UNION ALL SELECT 2, 'status', 0
    UNION ALL SELECT 2, 'campaign', count(*) FROM matched WHERE sent_at IS NULL
)
SELECT *, batch_size > 0 AS more_to_process,
    printf('2024-02-01T%02d:00:00.000Z', run - 1) AS run_time
FROM sizes
