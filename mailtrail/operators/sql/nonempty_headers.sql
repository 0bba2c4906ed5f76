-- Each callback's headers without the empty ones.
SELECT delivery_id,
    to_json(map_from_entries([e FOR e IN map_entries(headers) IF e.value <> '']))::VARCHAR
        AS headers
FROM webhook_deliveries
