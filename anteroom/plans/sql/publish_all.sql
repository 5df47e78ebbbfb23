-- Publish all three datasets as of now, and return the manifest as one flat row.
-- uses: searchable, org_first_seen, done_years, history
SELECT
    epoch(TIMESTAMP '2026-08-15 12:00:00')::BIGINT AS version,
    '2026-08-15T12:00:00Z' AS built_at,
    ['filings.parquet', 'activities.parquet', 'org_first_seen.parquet'] AS files,
    count(*) AS filings_rows,
    (SELECT count(*) FROM searchable) AS activities_rows,
    (SELECT count(*) FROM org_first_seen) AS org_first_seen_rows,
    min(dt_posted) AS min_dt_posted,
    max(dt_posted) AS max_dt_posted,
    ARRAY(SELECT filing_year FROM done_years ORDER BY 1) AS years_covered,
    (FROM history) AS first_time_reliable
FROM filings
