-- The registrant as each sound delivery describes it.
-- uses: sound_documents, name_keys
SELECT delivery_id, registrant_id, house_id AS house_registrant_id,
    registrant.* EXCLUDE (id, house_registrant_id, dt_updated), updated AS dt_updated, name_norm
FROM sound_documents JOIN name_keys k ON k.name IS NOT DISTINCT FROM registrant.name
WHERE registrant_id IS NOT NULL
