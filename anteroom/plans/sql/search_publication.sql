-- The published filings that each of four searches finds, with their matching activities.
-- uses: searchable, publish_filings
WITH found AS (
    SELECT search_name, filing_uuid, list(activity_id ORDER BY activity_id) AS activity_ids
    FROM (SELECT *, unnest(['levies', 'statutes', 'care', 'spending']) AS search_name FROM searchable)
    WHERE CASE search_name
        WHEN 'levies' THEN regexp_matches(text, '(?i)\b(import levy|schedule 4\.2)\b')
            AND NOT regexp_matches(text, '(?i)\bqeshara\b') AND code IN ('XCM', 'CUS')
        WHEN 'statutes' THEN regexp_matches(text, '(?i)\bnorvalia\b')
            AND regexp_matches(text, '(?i)\bact\b') AND code <> 'DIP'
        WHEN 'care' THEN regexp_matches(text, '(?i)\b(crèche|patient''s rebate)\b')
        WHEN 'spending' THEN NOT regexp_matches(text, '(?i)\bbill\b') AND code = 'SPN'
    END
    GROUP BY ALL
)
SELECT found.*, dt_posted, client_name, registrant_name, income, expenses
FROM found JOIN publish_filings USING (filing_uuid)
