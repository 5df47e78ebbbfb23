-- The organizations that look new but are linked by a rename to one that filed before.
-- uses: org_first_seen, org_identity_clusters
SELECT name_norm, first_date,
    first_value(name_norm) OVER debuts AS earlier_name_norm,
    first_value(first_date) OVER debuts AS earlier_date
FROM org_first_seen JOIN org_identity_clusters ON client_id = first_client_id
WINDOW debuts AS (PARTITION BY cluster_id ORDER BY first_date, name_norm)
QUALIFY first_date > earlier_date
