-- The filings with an organization, once per topic, with their number of tagged activities.
-- uses: topic_activities, org_filings
SELECT *
FROM (SELECT topic_key, filing_uuid, count(*) AS matches FROM topic_activities GROUP BY ALL)
JOIN org_filings USING (filing_uuid)
