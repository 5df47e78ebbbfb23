-- The lobbyists whose main firm changes from one active year to the next.
-- uses: stored_mentions
WITH main_firms AS (
    SELECT lobbyist_id, filing_year, registrant_id
    FROM stored_mentions
    WHERE filing_year IS NOT NULL AND registrant_id IS NOT NULL
    GROUP BY lobbyist_id, filing_year, registrant_id
    QUALIFY row_number() OVER (
        PARTITION BY lobbyist_id, filing_year ORDER BY count(DISTINCT filing_uuid) DESC, registrant_id
    ) = 1
)
SELECT later.lobbyist_id, later.filing_year, earlier.filing_year AS previous_year,
    earlier.registrant_id AS from_registrant_id, later.registrant_id AS to_registrant_id
FROM main_firms later ASOF JOIN main_firms earlier
    ON later.lobbyist_id = earlier.lobbyist_id AND later.filing_year > earlier.filing_year
WHERE later.registrant_id <> earlier.registrant_id
