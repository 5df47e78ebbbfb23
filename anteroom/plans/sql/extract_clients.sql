-- The client as each sound delivery describes it.
-- uses: sound_documents
SELECT delivery_id, d.client_id, client.* EXCLUDE (id, client_id, effective_date),
    effective AS effective_date, client_key AS name_norm
FROM sound_documents d
WHERE d.client_id IS NOT NULL
