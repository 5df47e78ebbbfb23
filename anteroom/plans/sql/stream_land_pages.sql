-- Land the documents of all sound pages by reporting year, and list what has been landed.
-- uses: validate_pages, typed_documents
SELECT fetch_id, place::INT AS position, p.page_no, filing_uuid, d.filing_year, dt_posted, income,
    coalesce(len(lobbying_activities), 0) AS activities
FROM typed_documents d JOIN validate_pages p USING (fetch_id)
WHERE status = 'sound'
