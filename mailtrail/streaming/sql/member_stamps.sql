-- The stamps when all emails arrive in one batch, so that each user's earliest send is taken.
-- uses: flagged_members
SELECT id, user_id, changed AND email_sent_at IS NOT NULL AS stamped_now,
    email_sent_at, bonus_start_at, bonus_expires_at
FROM flagged_members
