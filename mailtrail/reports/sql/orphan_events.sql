SELECT provider_email_id, count(*) AS events,
    count(*) FILTER (status_id BETWEEN 4 AND 9) AS ranked_events,
    coalesce(array_to_string(list_sort(list_distinct(list(status_id))), ','), '') AS status_ids,
    min(webhook_received_at) AS first_event_at, max(webhook_received_at) AS last_event_at
FROM email_events ANTI JOIN email_queue USING (provider_email_id)
WHERE provider_email_id IS NOT NULL GROUP BY provider_email_id
