-- The entity rows after a load.
-- uses: stale_activities, loaded_entities
SELECT * FROM activity_government_entities ANTI JOIN stale_activities USING (activity_id)
UNION ALL
SELECT activity_id, entity.id, entity.name FROM loaded_entities WHERE is_last
