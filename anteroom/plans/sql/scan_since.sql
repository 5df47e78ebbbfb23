-- The headers of the deliveries that an incremental load from since would take.
-- uses: loaded = recent_documents, extract_filings
SELECT * FROM extract_filings
