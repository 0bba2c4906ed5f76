-- uses: flagged_queue
SELECT * EXCLUDE (changed) FROM flagged_queue
