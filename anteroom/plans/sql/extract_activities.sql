-- The activities of every sound delivery, with ids that stay the same on every load.
-- uses: loaded_activities
SELECT place AS delivery_id, position, activity_id, filing_uuid,
    activity.* EXCLUDE (government_entities, lobbyists)
FROM loaded_activities
