-- The activities with an issue code, in any case, and who filed them.
-- uses: searchable
SELECT activity_id, filing_uuid, dt_posted, general_issue_code, s.description,
    lobby_clients.name AS client_name, registrants.name AS registrant_name
FROM searchable s LEFT JOIN lobby_clients USING (client_id) LEFT JOIN registrants USING (registrant_id)
WHERE code = 'XCM'
