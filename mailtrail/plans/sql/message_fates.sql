-- uses: appended_events, rejected_feed
SELECT record_id, 'inserted' AS outcome, * EXCLUDE (record_id) FROM appended_events
UNION ALL BY NAME
SELECT record_id, reason AS outcome FROM rejected_feed
