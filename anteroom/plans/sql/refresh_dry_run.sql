-- From when the next refresh would read, and how much it would load.
-- uses: refresh_start, due_documents
SELECT newest_posted, since,
    (SELECT count(*) FROM due_documents) AS due_deliveries,
    (SELECT count(DISTINCT filing_uuid) FROM due_documents) AS due_filings
FROM refresh_start
