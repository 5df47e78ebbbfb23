-- The activities of the last loaded copy of each filing.
-- uses: loaded_activities
SELECT activity_id, filing_uuid, activity.* EXCLUDE (government_entities, lobbyists)
FROM loaded_activities WHERE is_last
