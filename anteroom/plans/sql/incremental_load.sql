-- Merge the filings posted since a time, and list the filings stored afterwards.
-- uses: loaded = recent_documents, filing_inventory
SELECT * FROM filing_inventory
