-- When each organization first took up each topic.
-- uses: topic_org_filings, org_first_seen
SELECT topic_key, name_norm, min(dt_posted)::DATE AS first_topic_date, first_date,
    (first_topic_date - first_date)::INT AS days_after_debut
FROM topic_org_filings JOIN org_first_seen USING (name_norm)
WHERE dt_posted IS NOT NULL
GROUP BY topic_key, name_norm, first_date
