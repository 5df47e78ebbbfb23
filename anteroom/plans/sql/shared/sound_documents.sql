-- The documents that can be stored.
-- uses: typed_documents
SELECT * FROM typed_documents WHERE len(faults) = 0
