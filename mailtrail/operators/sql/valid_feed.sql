-- uses: parsed_feed
SELECT * EXCLUDE (reason) FROM parsed_feed WHERE reason IS NULL
