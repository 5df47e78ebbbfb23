-- The last loaded copy of each filing.
-- uses: loaded = sound_documents
SELECT * FROM loaded
QUALIFY row_number() OVER (PARTITION BY filing_uuid ORDER BY page DESC, place DESC) = 1
