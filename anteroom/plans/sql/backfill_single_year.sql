-- Backfill one year, which overrides the range, and show the coverage afterwards.
-- uses: years = year_2022, loaded = backfill_documents
-- uses: ingest_state = backfill_markers, filings = upsert_filings, year_coverage
SELECT filing_year, filings, done, first_time_reliable FROM year_coverage
