-- uses: feed_summary
SELECT processed, invalid FROM feed_summary
