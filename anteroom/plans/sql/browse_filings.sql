-- One page of the published filings that pass a filter, newest first.
-- uses: publish_filings
SELECT filing_uuid, row_number() OVER (ORDER BY dt_posted DESC NULLS LAST, filing_uuid) AS position,
    filing_type, filing_year, dt_posted, income, expenses, registrant_name, client_name,
    issue_codes, government_entities, is_first_time_org
FROM publish_filings
WHERE filing_year BETWEEN 2013 AND 2020 AND filing_type IN ('Q1', 'Q2', 'Q3', 'Q4')
    AND list_contains(issue_codes, 'XCM')
QUALIFY position BETWEEN 11 AND 60
