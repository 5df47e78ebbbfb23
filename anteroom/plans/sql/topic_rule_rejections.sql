-- The keyword hits that a strip pattern or a list of codes keeps out of a topic.
-- uses: keyword_tests
SELECT activity_id, topic_key, general_issue_code,
    NOT bool_or(in_masked_text) AS masked, NOT bool_or(allowed) AS gated
FROM keyword_tests
GROUP BY activity_id, topic_key, general_issue_code
HAVING bool_or(in_text) AND (masked OR gated)
