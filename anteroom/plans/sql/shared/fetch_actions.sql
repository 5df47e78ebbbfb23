-- What a backfill of any range that includes its year does with each fetch.
-- uses: validate_pages
WITH fetches AS (
    SELECT p.*, d.state_value = '1' AS done,
        page_no <= coalesce(try_cast(regexp_extract(c.state_value, '^\d+$') AS HUGEINT), 0) AS passed
    FROM validate_pages p
    LEFT JOIN ingest_state d ON d.state_key = 'backfill_done_' || filing_year
    LEFT JOIN ingest_state c ON c.state_key = 'backfill_page_' || filing_year
), broken AS (
    SELECT filing_year, page_no FROM fetches WHERE NOT passed
    GROUP BY ALL HAVING NOT bool_or(status = 'sound')
)
SELECT fetch_id, filing_year, page_no,
    filing_year IN (SELECT filing_year FROM broken) AS year_broken,
    CASE
        WHEN done THEN 'year_done'
        WHEN passed THEN 'before_cursor'
        WHEN status <> 'sound' THEN 'faulty'
        WHEN EXISTS (FROM broken b WHERE b.filing_year = f.filing_year AND b.page_no < f.page_no)
            THEN 'blocked'
        ELSE 'load'
    END AS action
FROM fetches f
