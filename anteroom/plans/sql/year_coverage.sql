-- Which reporting years are loaded in full, and whether first-time flags can be trusted.
-- uses: done_years, history
SELECT filing_year, count(filing_uuid) AS filings,
    min(dt_posted) AS first_posted, max(dt_posted) AS last_posted,
    bool_or(d.filing_year IS NOT NULL) AS done, (FROM history) AS first_time_reliable
FROM filings FULL JOIN done_years d USING (filing_year)
WHERE filing_year IS NOT NULL
GROUP BY 1
