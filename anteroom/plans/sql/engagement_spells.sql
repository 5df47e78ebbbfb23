-- The unbroken runs of quarters in which a firm filed for a client.
WITH numbered AS (
    SELECT *, filing_year * 4 - 1 + list_position(
        ['first_quarter', 'second_quarter', 'third_quarter', 'fourth_quarter'], filing_period
    ) AS serial
    FROM filings
    WHERE registrant_id IS NOT NULL AND client_id IS NOT NULL AND serial IS NOT NULL
), starts AS (
    SELECT registrant_id, client_id, serial AS start FROM numbered
    EXCEPT
    SELECT registrant_id, client_id, serial + 1 FROM numbered
)
SELECT n.registrant_id, n.client_id, start // 4 AS start_year, start % 4 + 1 AS start_quarter,
    count(DISTINCT serial)::INT AS quarters, count(*) AS filings,
    count(termination_date) > 0 AS terminated
FROM numbered n ASOF JOIN starts s
    ON n.registrant_id = s.registrant_id AND n.client_id = s.client_id AND serial >= start
GROUP BY n.registrant_id, n.client_id, start
