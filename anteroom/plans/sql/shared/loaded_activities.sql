-- The activities of every loaded document, and whether that is the last copy of its filing.
-- uses: loaded = sound_documents, last_copies
SELECT
    a.*,
    (('0x' || sha1(a.filing_uuid || '|' || position)[:16])::UBIGINT % 9223372036854775808)::BIGINT
        AS activity_id,
    c.filing_uuid IS NOT NULL AS is_last
FROM (
    SELECT page, place, filing_uuid, unnest(lobbying_activities) AS activity,
        (generate_subscripts(lobbying_activities, 1) - 1)::INT AS position
    FROM loaded
) a LEFT JOIN last_copies c USING (page, place)
