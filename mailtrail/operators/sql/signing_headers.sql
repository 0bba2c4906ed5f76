-- Callbacks with the last non-empty value of each header that matters.
WITH listed AS (
    SELECT *, [e FOR e IN map_entries(headers) IF e.value <> ''] AS given FROM webhook_deliveries
)
SELECT delivery_id, received_at, body,
    coalesce([e.value FOR e IN given IF lower(e.key) = 'svix-id'][-1],
        [e.value FOR e IN given IF lower(e.key) = 'webhook-id'][-1]) AS webhook_id,
    coalesce([e.value FOR e IN given IF lower(e.key) = 'svix-timestamp'][-1],
        [e.value FOR e IN given IF lower(e.key) = 'webhook-timestamp'][-1]) AS signed_time,
    coalesce([e.value FOR e IN given IF lower(e.key) = 'svix-signature'][-1],
        [e.value FOR e IN given IF lower(e.key) = 'webhook-signature'][-1]) AS signatures,
    [e.value FOR e IN given IF lower(e.key) = 'x-forwarded-for'][-1] AS forwarded_for
FROM listed
