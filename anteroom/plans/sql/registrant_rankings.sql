-- The firms with the most reported income in each year, amended reports counting once.
-- uses: effective_reports
WITH totals AS (
    SELECT filing_year, registrant_id, round(sum(income), 2) AS income, count(*) AS reports,
        count(DISTINCT client_id) AS clients
    FROM effective_reports GROUP BY ALL
)
SELECT filing_year,
    (row_number() OVER (PARTITION BY filing_year ORDER BY income DESC, registrant_id))::INT AS rank,
    registrant_id, name AS registrant_name, income, reports, clients
FROM totals LEFT JOIN registrants USING (registrant_id)
WHERE income IS NOT NULL
QUALIFY rank <= 10
