-- The filings that have an organization, with its key and their client's name.
-- uses: name_keys
SELECT f.*, k.name_norm, c.name AS client_name
FROM filings f JOIN lobby_clients c USING (client_id) JOIN name_keys k USING (name)
WHERE k.name_norm <> ''
