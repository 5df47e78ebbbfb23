-- Each filing after a load, with its parties and the number of rows under it.
-- uses: upsert_filings, upsert_registrants, upsert_clients, replace_activity_trees
SELECT
    filing_uuid, filing_year, dt_posted, income, registrant_id, r.name AS registrant_name,
    client_id, c.name AS client_name, count(a.activity_id) AS activities,
    coalesce(sum(a.entity_rows), 0)::BIGINT AS entity_rows,
    coalesce(sum(a.lobbyist_rows), 0)::BIGINT AS lobbyist_rows
FROM upsert_filings
LEFT JOIN upsert_registrants r USING (registrant_id)
LEFT JOIN upsert_clients c USING (client_id)
LEFT JOIN replace_activity_trees a USING (filing_uuid)
GROUP BY ALL
