-- The number of filings for each value of every filter, to fill the filter menus.
-- uses: searchable
WITH facet_values(facet, facet_value, filing_uuid) AS (
    SELECT 'year', filing_year::TEXT, filing_uuid FROM filings
    UNION SELECT 'type', filing_type, filing_uuid FROM filings
    UNION SELECT 'client_state', state, filing_uuid FROM filings JOIN lobby_clients USING (client_id)
    UNION SELECT 'client_country', country, filing_uuid
        FROM filings JOIN lobby_clients USING (client_id)
    UNION SELECT 'issue_code', general_issue_code, filing_uuid FROM searchable
    UNION SELECT 'entity', entity_name, filing_uuid
        FROM searchable JOIN activity_government_entities USING (activity_id)
)
SELECT facet, facet_value, count(*) AS filings
FROM facet_values WHERE facet_value IS NOT NULL GROUP BY ALL
