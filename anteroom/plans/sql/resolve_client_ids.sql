-- The numbers that the loose id fields of every delivery resolve to.
-- uses: typed_documents
SELECT delivery_id, d.client_id,
    CASE
        WHEN given_id IS NOT NULL THEN 'given'
        WHEN d.client_id IS NULL THEN 'none'
        ELSE 'surrogate'
    END AS id_source,
    house_id AS house_registrant_id
FROM typed_documents d
