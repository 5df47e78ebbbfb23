-- The activities that hold each whole word or exact phrase.
-- uses: searchable
SELECT term, activity_id, filing_uuid, dt_posted, description
FROM (SELECT *, unnest(['ev', 'import levy', 'schedule 4.2', 'crèche']) AS term FROM searchable)
WHERE contains(lower(text), term) AND regexp_matches(text, '\b' || regexp_escape(term) || '\b', 'i')
