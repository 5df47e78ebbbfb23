-- Publish one wide, searchable row per activity.
-- uses: tag_topics
SELECT a.* EXCLUDE (foreign_entity_issues),
    ARRAY(SELECT topic_key FROM tag_topics t WHERE t.activity_id = a.activity_id ORDER BY 1) AS topics,
    filing_year, filing_period, filing_period_display, dt_posted,
    client_id, lobby_clients.name AS client_name, registrant_id, registrants.name AS registrant_name
FROM lobbying_activities a
JOIN filings USING (filing_uuid)
LEFT JOIN registrants USING (registrant_id)
LEFT JOIN lobby_clients USING (client_id)
