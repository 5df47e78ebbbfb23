-- The lobbyist rows whose activity and filing are stored, with the filing's columns.
SELECT m.*, f.*
FROM activity_lobbyists m
JOIN lobbying_activities USING (activity_id)
JOIN filings f USING (filing_uuid)
