-- Each identified person as every mention in a sound delivery describes them.
-- uses: loaded_mentions, name_keys
SELECT place AS delivery_id, position, list_position, person.id AS lobbyist_id,
    person.* EXCLUDE (id), name_norm
FROM loaded_mentions JOIN name_keys ON name = concat_ws(' ', person.first_name, person.last_name)
