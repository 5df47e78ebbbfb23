-- Merge only the delivered filing headers, and return that table.
-- uses: last_copies
SELECT * FROM filings ANTI JOIN last_copies USING (filing_uuid)
UNION ALL
SELECT filing_uuid, filing_type, filing_type_display, filing_year, filing_period,
    filing_period_display, filing_document_url, dt_posted, termination_date, income, expenses,
    expenses_method, posted_by_name, registrant_id, client_id
FROM last_copies
