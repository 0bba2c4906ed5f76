-- uses: judged_messages
WITH counted AS (
    SELECT b.batch_id,
        count(origin) FILTER (reason IS NULL OR reason = 'bad_time') AS valid,
        count(*) FILTER (reason IN ('parse_error', 'missing_properties')) AS invalid,
        count(*) FILTER (reason = 'bad_time') AS bad_times,
        count(origin) FILTER (reason IS NULL AND status_id IS NULL) AS no_status
    FROM message_batches b LEFT JOIN judged_messages USING (batch_id)
    GROUP BY b.batch_id
)
SELECT batch_id,
    CASE WHEN valid + invalid = 0 THEN 'empty' WHEN valid = 0 THEN 'no_valid_events'
        WHEN bad_times > 0 THEN 'rolled_back' ELSE 'inserted' END AS outcome,
    if(outcome = 'rolled_back', 500, 200) AS status_code, valid, invalid,
    if(outcome = 'inserted', valid, 0) AS processed,
    if(outcome = 'inserted', no_status, 0) AS unmapped
FROM counted
