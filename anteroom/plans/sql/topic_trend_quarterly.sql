-- Each topic's volume and share of all lobbying by reporting period.
-- uses: tag_topics, searchable, year_span
WITH periods AS (
    SELECT *,
        unnest(['first_quarter', 'second_quarter', 'third_quarter', 'fourth_quarter', 'other']) AS period
    FROM year_span
), buckets AS (
    SELECT *, unnest((SELECT array_agg(topic_key) FROM topic_dictionary)) AS topic_key FROM periods
), placed AS (
    SELECT *, if(filing_period IN (SELECT period FROM periods), filing_period, 'other') AS period
    FROM searchable
)
SELECT b.topic_key, filing_year, period,
    CASE WHEN covered THEN count(t.activity_id) END AS activities,
    CASE WHEN covered THEN count(DISTINCT filing_uuid) FILTER (t.topic_key IS NOT NULL) END AS filings,
    CASE WHEN covered THEN count(DISTINCT client_id) FILTER (t.topic_key IS NOT NULL) END AS clients,
    activities / nullif(count(p.activity_id), 0) AS share
FROM buckets b
LEFT JOIN placed p USING (filing_year, period)
LEFT JOIN tag_topics t ON t.activity_id = p.activity_id AND t.topic_key = b.topic_key
GROUP BY b.topic_key, filing_year, period, covered
