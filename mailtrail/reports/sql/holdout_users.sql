-- uses: email_facts
WITH population AS (
    SELECT user_id FROM campaign_members WHERE user_id IS NOT NULL
    EXCEPT SELECT user_id FROM campaign_members WHERE email_sent_at IS NOT NULL
), strata AS (
    SELECT user_id, CASE WHEN bool_or(8 IN seen) THEN 'clicked'
        WHEN bool_or(9 IN seen) THEN 'opened' ELSE 'silent' END AS stratum
    FROM population LEFT JOIN email_facts USING (user_id) GROUP BY user_id
)
SELECT *, count(*) OVER (PARTITION BY stratum) AS stratum_users
FROM strata
QUALIFY row_number() OVER (PARTITION BY stratum ORDER BY sha256('holdout:' || user_id))
    <= ceil(stratum_users / 10)
