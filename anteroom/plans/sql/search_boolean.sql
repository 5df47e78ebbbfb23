-- The activities that match each of several searches, which are numbered from 1.
-- uses: searchable
SELECT search_no, activity_id, filing_uuid, general_issue_code
FROM (SELECT *, unnest([1, 2, 3, 4]) AS search_no FROM searchable)
WHERE CASE search_no
    WHEN 1 THEN code = 'XCM' AND regexp_matches(text, '(?i)\bnorvalia\b')
        AND NOT regexp_matches(text, '(?i)\bqeshara\b')
    WHEN 2 THEN regexp_matches(text, '(?i)\b(import levy|surcharge)\b') AND code <> 'CUS'
    WHEN 3 THEN code = 'SPN' AND NOT regexp_matches(text, '(?i)\bbill\b')
    WHEN 4 THEN regexp_matches(text, '(?i)\breview\b')
        AND regexp_matches(text, '(?i)\b(grid|ore|tidal power)\b')
END
