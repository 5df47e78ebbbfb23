-- The newest stored posting time, and from when a refresh reads.
SELECT
    max(dt_posted) AS newest_posted,
    date_trunc('second', max(dt_posted) - INTERVAL 3 DAY) AS since
FROM main.filings
