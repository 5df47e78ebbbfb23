-- Whether each fetched page can be stored whole. Faulty ones are quarantined in the store.
-- uses: raw_documents = page_documents, typed_documents
WITH counted AS (
    SELECT *,
        (SELECT count(*) FROM typed_documents d WHERE d.fetch_id = p.fetch_id AND len(faults) > 0)
            AS faulty
    FROM page_lists p
)
SELECT fetch_id, filing_year, page_no,
    CASE
        WHEN object IS NULL THEN 'bad_json'
        WHEN results IS NULL THEN 'no_results'
        WHEN faulty > 0 THEN 'bad_filing'
        ELSE 'sound'
    END AS status,
    len(results) AS documents,
    CASE WHEN results IS NOT NULL THEN faulty END AS faulty_documents
FROM counted
