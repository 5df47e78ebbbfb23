-- What comes of each faulty delivery, from one load of the feed as if it had arrived corrected.
-- uses: raw_documents = corrected_documents, filing_inventory
SELECT d.delivery_id, d.filing_uuid,
    CASE WHEN len(d.faults) > 0 THEN 'held'
        WHEN d.delivery_id NOT IN (SELECT delivery_id FROM last_copies) THEN 'superseded'
        WHEN d.filing_uuid IN (
            SELECT filing_uuid FROM filings
            UNION SELECT filing_uuid FROM loaded WHERE NOT was_corrected
        ) THEN 'replaced'
        ELSE 'inserted'
    END AS outcome,
    d.faults, stored.income, stored.registrant_name, stored.client_name, stored.activities
FROM typed_documents d LEFT JOIN filing_inventory stored ON stored.filing_uuid = d.filing_uuid
WHERE d.was_corrected OR len(d.faults) > 0
