-- The sound deliveries posted from 2025 on.
-- uses: sound_documents
SELECT * FROM sound_documents WHERE dt_posted >= TIMESTAMP '2025-01-01'
