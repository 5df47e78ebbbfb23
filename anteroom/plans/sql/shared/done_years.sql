-- The years marked as loaded in full.
SELECT right(state_key, 4)::INT AS filing_year
FROM ingest_state
WHERE regexp_full_match(state_key, 'backfill_done_\d{4}') AND state_value = '1'
