-- Single records and the records inside batch envelopes.
SELECT record_id, received_at, body FROM event_messages
UNION ALL
SELECT record.record_id, received_at, record.body
FROM (SELECT received_at, unnest(records) AS record FROM message_batches)
