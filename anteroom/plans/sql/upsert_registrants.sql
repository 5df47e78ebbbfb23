-- Merge only the delivered registrants, and return that table.
-- uses: loaded = sound_documents, name_keys
WITH delivered AS (
    SELECT registrant_id, registrant.* EXCLUDE (id, house_registrant_id, dt_updated),
        updated AS dt_updated,
        first_value(house_id) OVER (PARTITION BY registrant_id ORDER BY page, place DESC) AS first_id
    FROM loaded
    WHERE registrant_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY registrant_id ORDER BY page DESC, place DESC) = 1
), merged AS (
    SELECT * FROM registrants ANTI JOIN delivered USING (registrant_id)
    UNION ALL BY NAME
    SELECT d.* EXCLUDE (first_id),
        if(s.registrant_id IS NULL, first_id, s.house_registrant_id) AS house_registrant_id
    FROM delivered d LEFT JOIN registrants s ON s.registrant_id = d.registrant_id
)
SELECT registrant_id, house_registrant_id, m.name, name_norm,
    m.* EXCLUDE (registrant_id, house_registrant_id, name)
FROM merged m JOIN name_keys k ON k.name IS NOT DISTINCT FROM m.name
