-- The effective reports, and those that lack a party or period and so stand for themselves.
-- uses: effective_reports
SELECT filing_uuid, filing_year, income, expenses FROM filings
WHERE filing_type LIKE 'Q%' AND (
    filing_uuid IN (SELECT filing_uuid FROM effective_reports)
    OR registrant_id IS NULL OR client_id IS NULL OR filing_year IS NULL OR filing_period IS NULL
)
