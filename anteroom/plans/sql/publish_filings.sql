-- Publish one wide row per filing.
-- uses: org_filings, org_first_seen
WITH codes AS (
    SELECT filing_uuid, list_sort(list_distinct(array_agg(general_issue_code))) AS issue_codes
    FROM lobbying_activities GROUP BY ALL
), approached AS (
    SELECT filing_uuid, array_agg(DISTINCT entity_name ORDER BY entity_name) AS entity_names
    FROM lobbying_activities JOIN activity_government_entities USING (activity_id)
    WHERE entity_name IS NOT NULL GROUP BY ALL
), debuts AS (
    SELECT filing_uuid FROM org_filings JOIN org_first_seen USING (name_norm)
    WHERE dt_posted::DATE = first_date
)
SELECT
    filings.* EXCLUDE (
        filing_document_url, expenses_method, posted_by_name, registrant_id, client_id
    ),
    registrants.name AS registrant_name, registrant_id,
    lobby_clients.name AS client_name, client_id,
    lobby_clients.state AS client_state, lobby_clients.country AS client_country,
    issue_codes, coalesce(entity_names, []) AS government_entities,
    filing_uuid IN (FROM debuts) AS is_first_time_org
FROM filings
LEFT JOIN registrants USING (registrant_id)
LEFT JOIN lobby_clients USING (client_id)
LEFT JOIN codes USING (filing_uuid)
LEFT JOIN approached USING (filing_uuid)
