-- The name key of every lobbyist, and how many others share it.
-- uses: name_keys
SELECT lobbyist_id, name_norm,
    if(name_norm = '', 0, count(*) OVER (PARTITION BY name_norm) - 1) AS namesakes
FROM lobbyists JOIN name_keys ON name = concat_ws(' ', first_name, last_name)
