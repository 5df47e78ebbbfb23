-- How many organizations first appear each year, and how many of them file in later years.
-- uses: org_filings, org_first_seen
WITH debuts AS (SELECT name_norm, year(first_date)::INT AS debut_year FROM org_first_seen)
SELECT debut_year, year(dt_posted)::INT AS posted_year, count(DISTINCT name_norm) AS organizations,
    organizations / (SELECT count(*) FROM debuts o WHERE o.debut_year = d.debut_year) AS share
FROM org_filings JOIN debuts d USING (name_norm)
WHERE dt_posted IS NOT NULL
GROUP BY debut_year, posted_year
