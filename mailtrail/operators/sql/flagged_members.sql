-- The campaign table after one run, with the matched rows flagged.
-- uses: unstamped_sends
WITH stamped AS (
    SELECT id, user_id, sent_at AS email_sent_at, sent_at AS bonus_start_at,
        sent_at + INTERVAL 7 DAY AS bonus_expires_at, TIMESTAMPTZ '2024-02-01' AS updated_at
    FROM campaign_members m JOIN unstamped_sends USING (user_id)
    WHERE m.email_sent_at IS NULL
)
SELECT *, true AS changed FROM stamped
UNION ALL
SELECT *, false FROM campaign_members ANTI JOIN stamped USING (id)
