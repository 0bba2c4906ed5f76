-- uses: published_records
SELECT record_id::BIGINT AS delivery_id, body AS message FROM published_records
