-- Swap the activities of every delivered filing, and list the activities stored afterwards.
-- uses: merged_activities, merged_entities, merged_mentions
SELECT a.*,
    (SELECT count(*) FROM merged_entities e WHERE e.activity_id = a.activity_id) AS entity_rows,
    (SELECT count(*) FROM merged_mentions m WHERE m.activity_id = a.activity_id) AS lobbyist_rows
FROM merged_activities a
