-- The lobbyist rows after a load.
-- uses: stale_activities, loaded_mentions
SELECT * FROM activity_lobbyists ANTI JOIN stale_activities USING (activity_id)
UNION ALL
SELECT activity_id, person.id, mention.covered_position, mention.new
FROM loaded_mentions WHERE is_last
