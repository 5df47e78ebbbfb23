-- One alert per filing that matches a saved search, however often it is delivered.
-- uses: sound_documents
SELECT filing_uuid, delivery_id, dt_posted, client.name AS client_name,
    len(list_filter(lobbying_activities, lambda activity:
        regexp_matches(activity.description, '(?i)\b(norvalia|norvalian|import levy)\b')
        AND NOT regexp_matches(activity.description, '(?i)\bqeshara\b')
    )) AS matches
FROM sound_documents
WHERE matches > 0
QUALIFY row_number() OVER (PARTITION BY filing_uuid ORDER BY page_no, delivery_id) = 1
