-- How each topic moves by reporting year, with a break where a year is not fully loaded.
-- uses: topic_activities, year_span
WITH buckets AS (
    SELECT *, unnest((SELECT array_agg(topic_key) FROM topic_dictionary)) AS topic_key FROM year_span
)
SELECT topic_key, filing_year, covered,
    CASE WHEN covered THEN count(activity_id) END AS activities,
    CASE WHEN covered THEN count(DISTINCT filing_uuid) END AS filings,
    CASE WHEN covered THEN count(DISTINCT client_id) END AS clients
FROM buckets LEFT JOIN topic_activities USING (topic_key, filing_year)
GROUP BY topic_key, filing_year, covered
