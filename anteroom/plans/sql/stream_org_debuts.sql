-- The delivered organizations that no stored filing belongs to.
-- uses: sound_documents, org_filings
SELECT client_key AS name_norm, dt_posted AS first_posted, filing_uuid, client.name AS display_name
FROM sound_documents
WHERE dt_posted IS NOT NULL AND client_key <> ''
    AND client_key NOT IN (SELECT o.name_norm FROM org_filings o)
QUALIFY row_number() OVER (PARTITION BY client_key ORDER BY dt_posted, delivery_id) = 1
