-- The organizations with the most filings that match a search.
-- uses: searchable, org_filings
WITH matches AS (
    SELECT filing_uuid, count(*) AS matches FROM searchable
    WHERE regexp_matches(text, '(?i)\b(qeshara|qesharan)\b') AND code <> 'ARM'
    GROUP BY ALL
)
SELECT (row_number() OVER (ORDER BY count(*) DESC, name_norm))::INT AS rank, name_norm,
    count(*) AS filings, sum(m.matches)::BIGINT AS activities,
    sum(income) AS income, sum(expenses) AS expenses
FROM matches m JOIN org_filings USING (filing_uuid)
GROUP BY name_norm
QUALIFY rank <= 20
