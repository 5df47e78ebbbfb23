-- Which government entities are approached about each topic.
-- uses: topic_activities
SELECT topic_key, entity_name, count(DISTINCT activity_id) AS activities,
    count(DISTINCT filing_uuid) AS filings,
    activities / (SELECT count(*) FROM topic_activities o WHERE o.topic_key = t.topic_key) AS share
FROM topic_activities t JOIN activity_government_entities USING (activity_id)
WHERE entity_name IS NOT NULL
GROUP BY topic_key, entity_name
