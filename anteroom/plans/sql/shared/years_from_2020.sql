-- The years that a new store is built from.
SELECT unnest(generate_series(2020, 2026)) AS filing_year
