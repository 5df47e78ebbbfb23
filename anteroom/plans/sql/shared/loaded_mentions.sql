-- The identified people named by every loaded activity.
-- uses: loaded_activities
SELECT *, mention.lobbyist AS person
FROM (
    SELECT page, place, position, activity_id, is_last, unnest(activity.lobbyists) AS mention,
        (generate_subscripts(activity.lobbyists, 1) - 1)::INT AS list_position
    FROM loaded_activities
)
WHERE mention.lobbyist.id IS NOT NULL
