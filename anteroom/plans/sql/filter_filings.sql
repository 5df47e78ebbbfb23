-- All filings of one firm that approached one government entity.
-- uses: publish_filings, name_keys
SELECT filing_uuid, filing_year, dt_posted, income, expenses, client_name, issue_codes,
    government_entities
FROM publish_filings JOIN name_keys ON name = registrant_name
WHERE name_norm = 'brelkorva public affairs' AND list_contains(government_entities, 'Upper Assembly')
