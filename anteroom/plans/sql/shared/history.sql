-- Whether the done years have no gap and start early enough to call an organization new.
-- uses: done_years
SELECT coalesce(
    min(filing_year) <= 2013 AND max(filing_year) - min(filing_year) + 1 = count(*), false
) AS reliable
FROM done_years
