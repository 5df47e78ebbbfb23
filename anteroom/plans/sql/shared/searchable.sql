-- The activities of stored filings, with text and code in a form that is never null.
SELECT *, coalesce(description, '') AS text, upper(coalesce(general_issue_code, '')) AS code
FROM lobbying_activities JOIN filings USING (filing_uuid)
