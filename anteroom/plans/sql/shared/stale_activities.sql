-- The stored activities of filings that are loaded again.
-- uses: loaded = sound_documents
SELECT * FROM lobbying_activities WHERE filing_uuid IN (SELECT filing_uuid FROM loaded)
