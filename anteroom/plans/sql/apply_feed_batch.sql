-- Merge the whole feed, and count the rows of each table before and after.
-- uses: upsert_filings, upsert_registrants, upsert_clients, upsert_lobbyists
-- uses: merged_activities, merged_entities, merged_mentions
SELECT * FROM (VALUES
    ('filings', (SELECT count(*) FROM filings), (SELECT count(*) FROM upsert_filings)),
    ('registrants', (SELECT count(*) FROM registrants), (SELECT count(*) FROM upsert_registrants)),
    ('lobby_clients', (SELECT count(*) FROM lobby_clients), (SELECT count(*) FROM upsert_clients)),
    ('lobbyists', (SELECT count(*) FROM lobbyists), (SELECT count(*) FROM upsert_lobbyists)),
    ('lobbying_activities',
        (SELECT count(*) FROM lobbying_activities), (SELECT count(*) FROM merged_activities)),
    ('activity_government_entities',
        (SELECT count(*) FROM activity_government_entities), (SELECT count(*) FROM merged_entities)),
    ('activity_lobbyists',
        (SELECT count(*) FROM activity_lobbyists), (SELECT count(*) FROM merged_mentions))
) counts(table_name, rows_before, rows_after)
