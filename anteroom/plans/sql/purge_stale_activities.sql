-- Tag the store, delete the activities of every delivered filing, and list what went.
-- uses: stale_activities, tag_topics
SELECT activity_id, filing_uuid,
    (SELECT count(*) FROM activity_government_entities e WHERE e.activity_id = a.activity_id)
        AS entity_rows,
    (SELECT count(*) FROM activity_lobbyists m WHERE m.activity_id = a.activity_id) AS lobbyist_rows,
    (SELECT count(*) FROM tag_topics t WHERE t.activity_id = a.activity_id) AS tag_rows
FROM stale_activities a
