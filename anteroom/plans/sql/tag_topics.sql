-- Rebuild the store's tags: one row per activity and topic.
-- uses: keyword_tests
SELECT DISTINCT activity_id, topic_key FROM keyword_tests WHERE in_masked_text AND allowed
