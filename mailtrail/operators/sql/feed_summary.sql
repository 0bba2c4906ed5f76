-- uses: parsed_feed
SELECT count(*) - count(reason) AS processed, count(reason) AS invalid,
    CASE WHEN count(*) = 0 THEN 'empty' WHEN processed = 0 THEN 'no_valid_events' ELSE 'inserted'
    END AS outcome
FROM parsed_feed
