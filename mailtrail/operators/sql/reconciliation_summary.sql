-- uses: pending_changes
SELECT count(*) AS batch_size, count(*) > 0 AS more_to_process,
    '2024-02-01T00:00:00.000Z' AS run_time
FROM pending_changes
