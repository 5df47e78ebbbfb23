-- The entities named by every loaded activity.
-- uses: loaded_activities
SELECT place, activity_id, is_last, unnest(activity.government_entities) AS entity
FROM loaded_activities
