-- One summary per organization across all its client ids and firms.
-- uses: org_filings, topic_org_filings
SELECT name_norm, count(*) AS filings, count(DISTINCT client_id) AS client_ids,
    count(DISTINCT registrant_id) AS registrants,
    min(dt_posted)::DATE AS first_date, max(dt_posted)::DATE AS last_date,
    sum(income) AS income, sum(expenses) AS expenses,
    list_sort(ARRAY(
        SELECT DISTINCT topic_key FROM topic_org_filings t WHERE t.name_norm = f.name_norm
    )) AS topics
FROM org_filings f
GROUP BY name_norm
