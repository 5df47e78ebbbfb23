-- The broken references and repeated rows in a store that enforces no foreign keys.
SELECT 'unknown_registrant' AS check_name, count(*) AS rows_checked,
    count(registrant_id) FILTER (registrant_id NOT IN (SELECT registrant_id FROM registrants))
        AS rows_failed
FROM filings
UNION ALL
SELECT 'unknown_client', count(*),
    count(client_id) FILTER (client_id NOT IN (SELECT client_id FROM lobby_clients))
FROM filings
UNION ALL
SELECT 'activity_without_filing', count(*),
    count(*) FILTER (filing_uuid NOT IN (SELECT filing_uuid FROM filings))
FROM lobbying_activities
UNION ALL
SELECT 'entity_without_activity', count(*),
    count(*) FILTER (activity_id NOT IN (SELECT activity_id FROM lobbying_activities))
FROM activity_government_entities
UNION ALL
SELECT 'repeated_entity', count(*), count(*) - count(DISTINCT e) FROM activity_government_entities e
UNION ALL
SELECT 'mention_without_activity', count(*),
    count(*) FILTER (activity_id NOT IN (SELECT activity_id FROM lobbying_activities))
FROM activity_lobbyists
UNION ALL
SELECT 'unknown_lobbyist', count(*),
    count(*) FILTER (lobbyist_id NOT IN (SELECT lobbyist_id FROM lobbyists))
FROM activity_lobbyists
UNION ALL
SELECT 'repeated_mention', count(*), count(*) - count(DISTINCT m) FROM activity_lobbyists m
