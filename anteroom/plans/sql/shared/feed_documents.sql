-- The deliveries, each with the page that it came on and its place there.
SELECT *, [page_no] AS page, delivery_id AS place FROM filing_feed
