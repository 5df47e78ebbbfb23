-- Build a new store from the fetched pages alone, publish it, and return its activities.
-- Stored filings and parties need not be emptied: loaded ones replace all that an activity reaches.
-- uses: ingest_state = no_markers, years = years_from_2020, loaded = backfill_documents
-- uses: filings = upsert_filings, registrants = upsert_registrants, lobby_clients = upsert_clients
-- uses: lobbying_activities = new_activities, publish_activities
SELECT * FROM publish_activities
