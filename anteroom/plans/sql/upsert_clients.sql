-- Merge only the delivered clients, and return that table.
-- uses: loaded = sound_documents, name_keys
WITH delivered AS (
    SELECT d.client_id, client.name, client.general_description, client.client_government_entity,
        client.client_self_select, client.state, client.country, client.ppb_state,
        client.ppb_country, effective
    FROM loaded d
    WHERE d.client_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY d.client_id ORDER BY page DESC, place DESC) = 1
), merged AS (
    SELECT * FROM lobby_clients ANTI JOIN delivered USING (client_id) UNION ALL FROM delivered
)
SELECT client_id, m.name, name_norm, m.* EXCLUDE (client_id, name)
FROM merged m JOIN name_keys k ON k.name IS NOT DISTINCT FROM m.name
