-- Client ids grouped into organizations across renames.
-- uses: keys_borne
WITH RECURSIVE reached(client_id, other_id) AS (
    SELECT client_id, client_id FROM keys_borne
    UNION
    SELECT r.client_id, b.client_id
    FROM reached r
    JOIN keys_borne a ON a.client_id = r.other_id AND a.name_norm <> ''
    JOIN keys_borne b ON b.name_norm = a.name_norm
)
SELECT r.client_id, min(other_id) AS cluster_id, count(DISTINCT other_id) AS cluster_size,
    count(DISTINCT nullif(name_norm, '')) AS name_keys
FROM reached r JOIN keys_borne k ON k.client_id = r.other_id
GROUP BY r.client_id
