-- What each keyword contributes to its topic, to find dead and redundant ones.
-- uses: keyword_tests
SELECT topic_key, keyword, count(*) FILTER (in_text) AS raw_hits, count(*) FILTER (tags) AS tagged,
    count(*) FILTER (tags AND tagging_keywords = 1) AS sole_hits
FROM (
    SELECT *, in_masked_text AND allowed AS tags,
        count(*) FILTER (tags) OVER (PARTITION BY topic_key, activity_id) AS tagging_keywords
    FROM keyword_tests
)
GROUP BY topic_key, keyword
