-- A search charted by reporting year as if it were a topic.
-- uses: searchable, year_span
WITH matches AS (
    SELECT * FROM searchable
    WHERE regexp_matches(text, '(?i)\b(norvalia|norvalian)\b')
        AND NOT regexp_matches(text, '(?i)\btavesk accord\b')
)
SELECT filing_year,
    CASE WHEN covered THEN count(activity_id) END AS activities,
    CASE WHEN covered THEN count(DISTINCT filing_uuid) END AS filings,
    CASE WHEN covered THEN count(DISTINCT client_id) END AS clients
FROM year_span LEFT JOIN matches USING (filing_year)
GROUP BY filing_year, covered
