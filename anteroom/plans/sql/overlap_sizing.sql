-- How many new filings arrive too late for each possible refresh overlap.
-- uses: sound_documents
WITH first_copies AS (
    SELECT dt_posted, greatest(
        (SELECT max(dt_posted) FROM filings),
        (SELECT max(e.dt_posted) FROM sound_documents e WHERE e.page_no < d.page_no)
    ) AS mark
    FROM sound_documents d
    WHERE dt_posted IS NOT NULL AND filing_uuid NOT IN (SELECT filing_uuid FROM filings)
    QUALIFY row_number() OVER (PARTITION BY filing_uuid ORDER BY page_no, delivery_id) = 1
)
SELECT overlap_days,
    (SELECT count(*) FROM first_copies) AS new_filings,
    (SELECT count(*) FROM first_copies WHERE dt_posted < mark - to_days(overlap_days)) AS too_late
FROM (SELECT unnest([0, 1, 3, 7, 14, 30, 90]) AS overlap_days)
