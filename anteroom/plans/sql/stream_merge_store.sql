-- Keep the store current from the feed, and list the filings stored afterwards.
-- uses: filing_inventory
SELECT * FROM filing_inventory
