-- The activities after a load.
-- uses: stale_activities, new_activities
SELECT * FROM lobbying_activities ANTI JOIN stale_activities USING (filing_uuid)
UNION ALL
SELECT * FROM new_activities
