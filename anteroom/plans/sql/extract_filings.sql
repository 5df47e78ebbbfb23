-- The typed header of every sound delivery.
-- uses: loaded = sound_documents
SELECT delivery_id, filing_uuid, filing_type, filing_type_display, filing_year, filing_period,
    filing_period_display, filing_document_url, dt_posted, termination_date, income, expenses,
    expenses_method, posted_by_name, registrant_id, client_id
FROM loaded
