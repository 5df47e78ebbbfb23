-- The same amounts on standing reports only, so that an amended report counts once.
-- uses: filings = standing_reports, topic_reported_amounts
SELECT * FROM topic_reported_amounts
