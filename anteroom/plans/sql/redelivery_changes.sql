-- What the source changes in filings that it delivers again, and how often.
-- uses: sound_documents
WITH field_values AS (
    SELECT filing_uuid, page_no, delivery_id,
        unnest(['filing_year', 'dt_posted', 'income', 'expenses', 'registrant_id', 'client_id',
            'activities']) AS field,
        unnest([filing_year::TEXT, dt_posted::TEXT, income::TEXT, expenses::TEXT,
            registrant_id::TEXT, d.client_id::TEXT, coalesce(lobbying_activities, [])::TEXT]) AS value
    FROM (SELECT 1) LEFT JOIN sound_documents d ON true
), compared AS (
    SELECT field, count(*) AS copies,
        first(value ORDER BY page_no, delivery_id)
            IS DISTINCT FROM last(value ORDER BY page_no, delivery_id) AS differs
    FROM field_values
    GROUP BY field, filing_uuid
)
SELECT field, count(*) FILTER (copies > 1) AS redelivered, count(*) FILTER (differs) AS changed
FROM compared
GROUP BY field
