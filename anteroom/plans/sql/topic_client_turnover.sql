-- How many organizations take up, keep and drop each topic from one year to the next.
-- uses: topic_org_filings, done_years
WITH buckets AS (
    SELECT filing_year, unnest((SELECT array_agg(topic_key) FROM topic_dictionary)) AS topic_key
    FROM done_years WHERE filing_year - 1 IN (FROM done_years)
), members AS (
    SELECT b.topic_key, b.filing_year,
        count(DISTINCT name_norm) FILTER (f.filing_year = b.filing_year) AS this_year,
        count(DISTINCT name_norm) FILTER (f.filing_year < b.filing_year) AS last_year,
        count(DISTINCT name_norm) AS either
    FROM buckets b LEFT JOIN topic_org_filings f
        ON f.topic_key = b.topic_key AND f.filing_year IN (b.filing_year, b.filing_year - 1)
    GROUP BY ALL
)
SELECT topic_key, filing_year, either - last_year AS entered,
    this_year + last_year - either AS stayed, either - this_year AS dropped
FROM members
