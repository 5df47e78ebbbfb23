-- Backfill all unfinished years, and list the filings stored afterwards.
-- uses: loaded = backfill_documents, filing_inventory
SELECT * FROM filing_inventory
