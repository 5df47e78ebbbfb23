-- The organizations with the most filings on each topic.
-- uses: topic_org_filings
SELECT topic_key,
    (row_number() OVER (PARTITION BY topic_key ORDER BY count(*) DESC, name_norm))::INT AS rank,
    name_norm, count(*) AS filings, sum(matches)::BIGINT AS activities,
    sum(income) AS income, sum(expenses) AS expenses
FROM topic_org_filings
GROUP BY topic_key, name_norm
QUALIFY rank <= 10
