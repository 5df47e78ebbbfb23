-- The sound deliveries that a refresh takes.
-- uses: sound_documents, refresh_start
SELECT * FROM sound_documents WHERE dt_posted >= (SELECT since FROM refresh_start)
