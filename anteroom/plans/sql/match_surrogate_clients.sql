-- The real client ids that could supersede each stored stand-in id.
-- uses: name_keys, keys_borne
SELECT c.client_id, k.name_norm,
    (SELECT count(*) FROM filings f WHERE f.client_id = c.client_id) AS filings,
    count(b.client_id) AS candidates,
    CASE WHEN candidates = 1 THEN min(b.client_id) END AS real_client_id
FROM lobby_clients c
JOIN name_keys k ON k.name IS NOT DISTINCT FROM c.name
LEFT JOIN keys_borne b ON b.name_norm = k.name_norm AND b.name_norm <> '' AND b.client_id > 0
WHERE c.client_id < 0
GROUP BY c.client_id, k.name_norm
