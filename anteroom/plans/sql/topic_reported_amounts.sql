-- The amounts reported on filings that mention each topic, by year.
-- uses: topic_activities
SELECT topic_key, filing_year, count(*) AS filings,
    count(*) FILTER (income IS NOT NULL OR expenses IS NOT NULL) AS filings_with_amount,
    sum(income) AS income, sum(expenses) AS expenses
FROM (SELECT DISTINCT * EXCLUDE (activity_id) FROM topic_activities)
GROUP BY topic_key, filing_year
