-- Merge only the delivered lobbyists, and return that table.
-- uses: loaded_mentions, name_keys
WITH delivered AS (
    SELECT person.id AS lobbyist_id, person.* EXCLUDE (id)
    FROM loaded_mentions
    QUALIFY row_number() OVER (
        PARTITION BY person.id ORDER BY page DESC, place DESC, position DESC, list_position DESC
    ) = 1
), merged AS (
    SELECT * FROM lobbyists ANTI JOIN delivered USING (lobbyist_id) UNION ALL FROM delivered
)
SELECT m.*, name_norm FROM merged m JOIN name_keys ON name = concat_ws(' ', first_name, last_name)
