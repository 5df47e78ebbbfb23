-- The progress markers of a new store.
SELECT * FROM main.ingest_state WHERE false
