-- The years of a backfill without a range.
SELECT unnest(generate_series(1999, 2026)) AS filing_year
