-- The tagged activities of stored filings, once per topic, with the filing's columns.
-- uses: tag_topics
SELECT topic_key, activity_id, f.*
FROM tag_topics JOIN lobbying_activities USING (activity_id) JOIN filings f USING (filing_uuid)
