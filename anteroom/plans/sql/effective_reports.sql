-- The one report that stands for each engagement and period after all amendments.
SELECT registrant_id, client_id, filing_year, filing_period, count(*) OVER versions AS versions,
    filing_uuid, dt_posted, income, expenses,
    first_value(income) OVER versions AS original_income,
    first_value(expenses) OVER versions AS original_expenses
FROM filings
WHERE filing_type LIKE 'Q%' AND registrant_id IS NOT NULL AND client_id IS NOT NULL
    AND filing_year IS NOT NULL AND filing_period IS NOT NULL
WINDOW versions AS (
    PARTITION BY registrant_id, client_id, filing_year, filing_period
    ORDER BY dt_posted NULLS FIRST, filing_uuid
)
QUALIFY lead(filing_uuid) OVER versions IS NULL
