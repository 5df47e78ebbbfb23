-- The year of a single-year backfill.
SELECT 2022 AS filing_year
