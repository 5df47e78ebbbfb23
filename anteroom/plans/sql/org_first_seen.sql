-- Publish each organization's first appearance.
-- uses: org_filings
SELECT name_norm, dt_posted::DATE AS first_date,
    CASE WHEN dt_posted IS NOT NULL THEN client_name END AS display_name,
    CASE WHEN dt_posted IS NOT NULL THEN client_id END AS first_client_id
FROM org_filings
QUALIFY row_number() OVER (PARTITION BY name_norm ORDER BY dt_posted NULLS LAST, client_id) = 1
