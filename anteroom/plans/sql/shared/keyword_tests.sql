-- Every activity against every keyword of every topic.
WITH keywords AS (
    SELECT DISTINCT topic_key, lower(trim(keyword)) AS keyword,
        coalesce(general_issue_codes, []) AS codes,
        nullif(array_to_string(strip_patterns, '|'), '') AS strip
    FROM (SELECT *, unnest(keywords) AS keyword FROM topic_dictionary)
    WHERE trim(keyword) <> ''
), texts AS (
    SELECT *, '(^|\W)(?i:' || regexp_escape(keyword) || ')(\W|$)' AS pattern
    FROM keywords LEFT JOIN lobbying_activities
        ON contains(lower(description), split_part(keyword, ' ', 1))
)
SELECT
    activity_id, general_issue_code, topic_key, keyword,
    regexp_matches(description, pattern) AS in_text,
    regexp_matches(coalesce(regexp_replace(description, strip, ' ', 'gi'), description), pattern)
        AS in_masked_text,
    len(codes) = 0 OR coalesce(list_contains(codes, general_issue_code), false) AS allowed
FROM texts
