-- The documents that a backfill loads.
-- uses: loaded_fetches, typed_documents
SELECT * FROM typed_documents SEMI JOIN loaded_fetches USING (fetch_id)
