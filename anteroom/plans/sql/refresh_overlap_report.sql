-- What the next refresh would do with each delivered filing.
-- uses: sound_documents, refresh_start
SELECT filing_uuid, count(*) AS deliveries,
    count(*) FILTER (dt_posted >= (SELECT since FROM refresh_start)) AS due_deliveries,
    CASE WHEN filing_uuid IN (SELECT filing_uuid FROM filings)
        THEN if(due_deliveries > 0, 'replaced', 'kept')
        ELSE if(due_deliveries > 0, 'inserted', 'missed')
    END AS outcome
FROM sound_documents
GROUP BY filing_uuid
