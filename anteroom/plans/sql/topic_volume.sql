-- How much lobbying mentions each topic.
-- uses: topic_activities
SELECT topic_key, label, count(activity_id) AS activities,
    count(DISTINCT filing_uuid) AS filings, count(DISTINCT client_id) AS clients
FROM topic_dictionary LEFT JOIN topic_activities USING (topic_key)
GROUP BY ALL
