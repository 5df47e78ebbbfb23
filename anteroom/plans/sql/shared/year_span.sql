-- Every year from the first to the last that is done or filed.
-- uses: done_years
SELECT year::INT AS filing_year, year IN (FROM done_years) AS covered
FROM (
    SELECT unnest(generate_series(min(filing_year), max(filing_year))) AS year
    FROM (SELECT filing_year FROM filings UNION FROM done_years)
)
