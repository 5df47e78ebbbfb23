-- The documents of all readable pages, each with the page that it came on and its place there.
-- uses: page_lists
SELECT fetch_id, page, place, unnest(from_json(document, '{
    "filing_uuid": "TEXT", "filing_type": "TEXT", "filing_type_display": "TEXT",
    "filing_year": "INT", "filing_period": "TEXT", "filing_period_display": "TEXT",
    "filing_document_url": "TEXT", "dt_posted": "TEXT", "termination_date": "TEXT",
    "income": "TEXT", "expenses": "TEXT", "expenses_method": "TEXT", "posted_by_name": "TEXT",
    "registrant": {"id": "BIGINT", "house_registrant_id": "TEXT", "name": "TEXT",
        "description": "TEXT", "address_1": "TEXT", "address_2": "TEXT", "city": "TEXT",
        "state": "TEXT", "zip": "TEXT", "country": "TEXT", "ppb_country": "TEXT",
        "contact_name": "TEXT", "dt_updated": "TEXT"},
    "client": {"id": "TEXT", "name": "TEXT", "general_description": "TEXT",
        "client_government_entity": "BOOLEAN", "client_self_select": "TEXT", "state": "TEXT",
        "country": "TEXT", "ppb_state": "TEXT", "ppb_country": "TEXT", "effective_date": "TEXT"},
    "lobbying_activities": [{"general_issue_code": "TEXT", "general_issue_code_display": "TEXT",
        "description": "TEXT", "foreign_entity_issues": "TEXT",
        "government_entities": [{"id": "INT", "name": "TEXT"}],
        "lobbyists": [{"covered_position": "TEXT", "new": "BOOLEAN", "lobbyist": {"id": "BIGINT",
            "prefix": "TEXT", "first_name": "TEXT", "middle_name": "TEXT", "last_name": "TEXT",
            "suffix": "TEXT"}}]}]
}'))
FROM (
    SELECT fetch_id, [filing_year, page_no, fetch_id] AS page,
        generate_subscripts(results, 1) - 1 AS place, unnest(results) AS document
    FROM page_lists
)
