-- The words that travel with each topic without being among its keywords.
-- uses: tag_topics
WITH held AS (
    SELECT DISTINCT activity_id, unnest(regexp_extract_all(lower(description), '[\pL\pN]+')) AS word
    FROM lobbying_activities
), known AS (
    SELECT topic_key,
        unnest(regexp_extract_all(lower(array_to_string(keywords, ' ')), '[\pL\pN]+')) AS word
    FROM topic_dictionary
), candidates AS (
    SELECT *, tagged / activities AS share
    FROM (
        SELECT topic_key, word, count(*) AS tagged
        FROM held JOIN tag_topics USING (activity_id) GROUP BY ALL
    )
    JOIN (SELECT word, count(*) AS activities FROM held GROUP BY ALL) USING (word)
    ANTI JOIN known USING (topic_key, word)
    WHERE tagged >= 5
)
SELECT topic_key,
    (row_number() OVER (PARTITION BY topic_key ORDER BY share DESC, tagged DESC, word))::INT AS rank,
    word, tagged, activities, share
FROM candidates
QUALIFY rank <= 10
