-- The exact text that matches a search, newest first, of one organization or of all.
-- uses: publish_activities, name_keys
SELECT activity_id, row_number() OVER (ORDER BY dt_posted DESC NULLS LAST, activity_id) AS position,
    filing_uuid, filing_year, filing_period, dt_posted, client_name, registrant_name,
    general_issue_code, description
FROM publish_activities JOIN name_keys ON name = client_name
WHERE name_norm = 'veltrasko harbor mills'
    AND regexp_matches(description, '(?i)\b(norvalia|qeshara)\b')
