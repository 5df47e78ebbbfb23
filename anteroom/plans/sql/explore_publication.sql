-- How much each published topic is lobbied, in which years, by whom and in what words.
-- uses: publish_activities, publish_filings, publish_all, name_keys
WITH tags AS (
    SELECT unnest(topics) AS topic_key, a.*, coalesce(name_norm, '') AS name_norm
    FROM publish_activities a LEFT JOIN name_keys ON name = client_name
), latest AS (
    SELECT *, first_value(description) OVER (
        PARTITION BY topic_key, filing_year, name_norm ORDER BY dt_posted DESC NULLS LAST, activity_id
    ) AS latest_description
    FROM tags
), mentions AS (
    SELECT topic_key, name_norm, filing_uuid, latest_description, count(*) AS matches
    FROM latest GROUP BY ALL
), totals AS (
    SELECT topic_key, filing_year, name_norm, latest_description, sum(matches)::BIGINT AS activities,
        count(*) AS filings, sum(income) AS income, sum(expenses) AS expenses,
        bool_or(is_first_time_org) AS debuts
    FROM mentions JOIN publish_filings USING (filing_uuid) GROUP BY ALL
)
SELECT topic_key, filing_year, name_norm,
    if(name_norm = '', NULL, row_number() OVER (
        PARTITION BY topic_key, filing_year, name_norm = '' ORDER BY filings DESC, name_norm
    ))::INT AS rank,
    activities, filings, income, expenses,
    coalesce(list_contains(years_covered, filing_year), false) AS covered,
    debuts AND first_time_reliable AS first_time, latest_description
FROM totals JOIN publish_all ON true
