-- How far each topic is lobbied by people who once held a government post.
-- uses: topic_activities
WITH mentions AS (
    SELECT *, bool_or(lower(trim(covered_position, ' ')) NOT IN ('', 'n/a', 'none'))
        OVER (PARTITION BY lobbyist_id) AS official
    FROM activity_lobbyists
)
SELECT topic_key, count(DISTINCT lobbyist_id) AS lobbyists,
    count(DISTINCT lobbyist_id) FILTER (official) AS former_officials,
    count(DISTINCT activity_id) FILTER (official) AS activities_with_official
FROM topic_dictionary
LEFT JOIN topic_activities USING (topic_key)
LEFT JOIN mentions USING (activity_id)
GROUP BY topic_key
