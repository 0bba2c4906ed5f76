-- Bounded runs one after the other, each carrying the list of ids updated so far.
-- uses: open_emails, pending_changes
WITH RECURSIVE backlog AS (
    SELECT id, new_status_id FROM open_emails LEFT JOIN pending_changes ON queue_id = id
), runs AS (
    SELECT 0 AS run, 0::BIGINT AS candidates, 1::BIGINT AS batch_size, []::BIGINT[] AS done
    UNION ALL
    SELECT run + 1, taken, len(batch), done || batch
    FROM runs, LATERAL (
        SELECT count(*) AS taken,
            coalesce(list(id ORDER BY id) FILTER (is_due), [])[:3000] AS batch
        FROM (
            SELECT id, new_status_id IS NOT NULL AND NOT list_contains(done, id) AS is_due
            FROM backlog
            WHERE NOT (list_contains(done, id) AND new_status_id IN (6, 7, 8, 9))
            QUALIFY row_number() OVER (ORDER BY id) <= 10000))
    WHERE batch_size > 0
)
SELECT run, candidates, batch_size, batch_size > 0 AS more_to_process,
    (SELECT count(*) FROM pending_changes) - len(done) AS pending
FROM runs WHERE run > 0
