-- What a backfill of these years would do with each fetched page.
-- uses: fetch_actions
SELECT fetch_id, filing_year, page_no,
    CASE WHEN filing_year BETWEEN 2012 AND 2021 THEN action ELSE 'out_of_range' END AS action
FROM fetch_actions
