-- The government entities that each delivered activity names.
-- uses: loaded_entities
SELECT place AS delivery_id, activity_id, entity.id AS entity_id, entity.name AS entity_name
FROM loaded_entities
