-- The fetches that a backfill loads.
-- uses: fetch_actions, years = all_years
SELECT * FROM fetch_actions SEMI JOIN years USING (filing_year) WHERE action = 'load'
