-- The name key of every client and registrant.
-- uses: name_keys
SELECT p.*, name_plain, name_norm
FROM (
    SELECT 'client' AS role, client_id AS id, name FROM lobby_clients
    UNION ALL
    SELECT 'registrant', registrant_id, name FROM registrants
) p JOIN name_keys k ON k.name IS NOT DISTINCT FROM p.name
