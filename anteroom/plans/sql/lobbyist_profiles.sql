-- One summary per lobbyist.
-- uses: stored_mentions
SELECT lobbyist_id, first_name, last_name,
    count(DISTINCT activity_id) AS activities, count(DISTINCT filing_uuid) AS filings,
    count(DISTINCT client_id) AS clients, count(DISTINCT registrant_id) AS registrants,
    first(covered_position ORDER BY dt_posted DESC NULLS LAST, covered_position)
        FILTER (lower(trim(covered_position, ' ')) NOT IN ('', 'n/a', 'none')) AS covered_position
FROM lobbyists LEFT JOIN stored_mentions USING (lobbyist_id)
GROUP BY lobbyist_id, first_name, last_name
