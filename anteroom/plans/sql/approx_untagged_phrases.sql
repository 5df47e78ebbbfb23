-- Frequent two-word phrases in the text that no topic covers.
-- uses: tag_topics
WITH untagged AS (
    SELECT activity_id, regexp_extract_all(lower(description), '[\pL\pN]+') AS words
    FROM lobbying_activities ANTI JOIN tag_topics USING (activity_id)
    WHERE description IS NOT NULL
)
SELECT word || ' ' || next_word AS phrase, count(DISTINCT activity_id) AS activities
FROM (SELECT activity_id, unnest(words) AS word, unnest(words[2:]) AS next_word FROM untagged)
WHERE length(word) >= 4 AND length(next_word) >= 4
GROUP BY phrase
HAVING activities >= 0.0045 * (SELECT count(*) FROM untagged)
