-- Run the scheduled refresh, and return the filings that it publishes.
-- uses: loaded = due_documents, stale_activities
-- uses: filings = upsert_filings, registrants = upsert_registrants, lobby_clients = upsert_clients
-- uses: lobbying_activities = merged_activities, activity_government_entities = merged_entities
-- uses: publish_filings
SELECT * FROM publish_filings
