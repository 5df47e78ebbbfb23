-- The number of tags of each topic, unused ones included.
-- uses: tag_topics
SELECT topic_key, label, count(activity_id) AS tags, (SELECT count(*) FROM tag_topics) AS total_tags
FROM topic_dictionary LEFT JOIN tag_topics USING (topic_key)
GROUP BY topic_key, label
