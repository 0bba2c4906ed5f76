-- Callbacks with their verdict. DuckDB's JSON allows NaN and trailing commas; those are refused.
-- uses: signing_headers
WITH padded_key AS (
    SELECT encode(rpad('fixture-signing-key', 64, chr(0)))::BIT AS bits
), checked AS (
    SELECT *,
        CASE WHEN regexp_full_match(signed_time, '[0-9]{1,18}')
            THEN floor(epoch(received_at))::BIGINT - try_cast(signed_time AS BIGINT)
        END AS age_seconds,
        'v1,' || to_base64(unhex(sha256(
            (SELECT xor(bits, unhex(repeat('5c', 64))::BIT)::BLOB FROM padded_key) || unhex(sha256(
                (SELECT xor(bits, unhex(repeat('36', 64))::BIT)::BLOB FROM padded_key)
                || encode(webhook_id || '.' || signed_time || '.' || coalesce(body, ''))
        ))))) AS expected,
        CASE WHEN json_valid(body) AND NOT regexp_matches(
            regexp_replace(body, '"(\\.|[^"\\])*"', '0', 'g'), '(?i)nan|inf|,\s*[\]}]')
            THEN body::JSON END AS doc
    FROM signing_headers
)
SELECT *, CASE
    WHEN webhook_id IS NULL OR signed_time IS NULL OR signatures IS NULL THEN 'missing_header'
    WHEN age_seconds IS NULL THEN 'bad_timestamp'
    WHEN age_seconds > 300 THEN 'too_old'
    WHEN age_seconds < -300 THEN 'too_new'
    WHEN NOT list_contains(string_split(signatures, ' '), expected) THEN 'mismatch'
    WHEN doc IS NULL THEN 'not_json'
    ELSE 'valid' END AS verdict
FROM checked
