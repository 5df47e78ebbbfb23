-- Each client id with every name key that it has had, stored or delivered.
-- uses: name_keys, sound_documents
SELECT client_id, name_norm FROM lobby_clients c JOIN name_keys k ON k.name IS NOT DISTINCT FROM c.name
UNION
SELECT d.client_id, client_key FROM sound_documents d WHERE d.client_id IS NOT NULL
