-- uses: verified_callbacks
WITH old_key AS (
    SELECT encode(rpad('retired-dummy-key', 64, chr(0)))::BIT AS bits
), tried AS (
    SELECT received_at, verdict = 'valid' AS by_new,
        verdict IN ('valid', 'mismatch') AND doc IS NOT NULL AND list_contains(
            string_split(signatures, ' '), 'v1,' || to_base64(unhex(sha256(
                (SELECT xor(bits, unhex(repeat('5c', 64))::BIT)::BLOB FROM old_key) || unhex(sha256(
                    (SELECT xor(bits, unhex(repeat('36', 64))::BIT)::BLOB FROM old_key)
                    || encode(webhook_id || '.' || signed_time || '.' || body)
        )))))) AS by_old
    FROM verified_callbacks
)
SELECT received_at::DATE AS day, count(*) AS deliveries,
    count(*) FILTER (by_new AND NOT by_old) AS new_only,
    count(*) FILTER (by_old AND NOT by_new) AS old_only,
    count(*) FILTER (by_old AND by_new) AS both_keys,
    count(*) FILTER (NOT by_old AND NOT by_new) AS neither,
    max(received_at) FILTER (by_old AND NOT by_new) AS last_old_only_at
FROM tried
GROUP BY day
