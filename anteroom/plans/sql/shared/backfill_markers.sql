-- The progress markers after a backfill.
-- uses: loaded_fetches, page_lists
WITH last_fetches AS (
    SELECT f.*, coalesce(p.object ->> 'next', '') AS next
    FROM loaded_fetches f JOIN page_lists p USING (fetch_id)
    QUALIFY row_number() OVER (PARTITION BY f.filing_year ORDER BY f.page_no DESC, fetch_id DESC) = 1
), saved AS (
    SELECT 'backfill_page_' || filing_year AS state_key, page_no::TEXT AS state_value
    FROM last_fetches
    UNION ALL
    SELECT 'backfill_done_' || filing_year, '1' FROM last_fetches WHERE next = '' AND NOT year_broken
)
SELECT * FROM saved
UNION ALL
SELECT * FROM ingest_state ANTI JOIN saved USING (state_key)
