-- The filings with which organizations first appear, if the loaded history can be trusted.
-- uses: org_filings, history
SELECT filing_uuid, name_norm, dt_posted, filing_type, client_name, r.name AS registrant_name
FROM org_filings LEFT JOIN registrants r USING (registrant_id)
WHERE (FROM history)
QUALIFY dt_posted::DATE = min(dt_posted::DATE) OVER (PARTITION BY name_norm)
