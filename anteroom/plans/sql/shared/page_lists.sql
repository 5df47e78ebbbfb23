-- Each fetch with its body as JSON if that is an object, and its results if those are a list.
SELECT
    fetch_id, filing_year, page_no, object,
    CASE WHEN json_type(object, '$.results') = 'ARRAY'
        THEN json_extract(object, '$.results[*]') END AS results
FROM (
    SELECT *, CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END AS object
    FROM backfill_pages
)
