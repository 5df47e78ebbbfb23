-- Which topics are lobbied together.
-- uses: topic_activities
WITH pairs AS (
    SELECT a.topic_key AS topic_a, b.topic_key AS topic_b, count(DISTINCT filing_uuid) AS filings,
        count(*) FILTER (a.activity_id = b.activity_id) AS activities
    FROM topic_activities a JOIN topic_activities b USING (filing_uuid)
    WHERE a.topic_key < b.topic_key
    GROUP BY ALL
)
SELECT *, filings / (
    SELECT count(DISTINCT filing_uuid) FROM topic_activities WHERE topic_key IN (topic_a, topic_b)
) AS jaccard
FROM pairs
