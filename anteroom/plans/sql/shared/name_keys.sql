-- The plain form and the key of every name in the store and in the raw documents.
-- uses: raw_documents = feed_documents
WITH people AS (
    SELECT unnest(activity.lobbyists).lobbyist AS person
    FROM (SELECT unnest(lobbying_activities) AS activity FROM raw_documents)
), spellings AS (
    SELECT name FROM lobby_clients
    UNION SELECT name FROM registrants
    UNION SELECT concat_ws(' ', first_name, last_name) FROM lobbyists
    UNION SELECT client.name FROM raw_documents
    UNION SELECT registrant.name FROM raw_documents
    UNION SELECT concat_ws(' ', person.first_name, person.last_name) FROM people
)
SELECT
    name,
    trim(regexp_replace(
        regexp_replace(lower(coalesce(name, '')), '\([^)]*\)', ' ', 'g'), '[^\pL\pN_]+', ' ', 'g'
    )) AS name_plain,
    trim(regexp_replace(
        ' ' || name_plain,
        '( (co|company|corp|corporation|inc|incorporated|llc|llp|lp|ltd|na|pc|pllc))+$',
        ''
    )) AS name_norm
FROM spellings
