-- The callbacks with their headers as JSON text.
SELECT delivery_id, received_at, to_json(headers)::VARCHAR AS headers, body FROM webhook_deliveries
