-- uses: pending_changes, capped_candidates
SELECT * FROM pending_changes WHERE queue_id IN (SELECT id FROM capped_candidates)
ORDER BY queue_id LIMIT 3000
