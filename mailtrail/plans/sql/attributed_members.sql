-- uses: flagged_members
SELECT * EXCLUDE (changed) FROM flagged_members
