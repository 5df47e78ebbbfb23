-- Deliveries per posting day, which shows deadline peaks, repeats and outages.
-- uses: sound_documents
SELECT dt_posted::DATE AS posted_date, count(*) AS deliveries,
    count(DISTINCT filing_uuid) AS filings, count(DISTINCT registrant_id) AS registrants
FROM sound_documents
WHERE dt_posted IS NOT NULL
GROUP BY ALL
