-- Topic counts per reporting year, corrected as filings are delivered again.
-- uses: last_copies, lobbying_activities = new_activities, tag_topics
SELECT topic_key, filing_year, sum(matches)::BIGINT AS activities, count(*) AS filings,
    sum(income) AS income
FROM (
    SELECT topic_key, filing_uuid, count(*) AS matches
    FROM tag_topics JOIN lobbying_activities USING (activity_id) GROUP BY ALL
) JOIN last_copies USING (filing_uuid)
GROUP BY topic_key, filing_year
