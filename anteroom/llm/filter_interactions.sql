-- What each of five filters removes from each source in every order, document by document.
WITH texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT part,
        doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS good,
        doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS toxic,
        concat(
            if(len(words) < 200, 'A', ''),
            if(100 * len(list_distinct(words)) < 50 * len(words), 'B', ''),
            if(100 * len(regexp_extract_all(body, '[A-Z]')) > 2 * length(body), 'C', ''),
            if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
            if(rank() OVER (PARTITION BY body ORDER BY doc_id NULLS LAST) > 1, 'E', '')
        ) AS failed
    FROM texts
), letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x
), steps AS (
    SELECT concat(a.x, b.x, c.x, d.x, e.x) AS filter_order, step::INT AS step,
        filter_order[step] AS letter
    FROM letters a, letters b, letters c, letters d, letters e, range(1, 6) numbers(step)
    WHERE list_unique([a.x, b.x, c.x, d.x, e.x]) = 5
), fates AS (
    SELECT *,
        CASE WHEN contains(failed, filter_order[1]) THEN 1
            WHEN contains(failed, filter_order[2]) THEN 2
            WHEN contains(failed, filter_order[3]) THEN 3
            WHEN contains(failed, filter_order[4]) THEN 4
            WHEN contains(failed, filter_order[5]) THEN 5
            ELSE 6
        END AS removed_at
    FROM judged, steps
)
SELECT part, filter_order, step,
    count(*) FILTER (removed_at > step) AS kept,
    count(*) FILTER (removed_at = step) AS removed,
    count(*) FILTER (removed_at < step AND contains(failed, letter)) AS redundant,
    count(*) FILTER (failed = letter) AS unique_fails,
    count(*) FILTER (removed_at = step AND good) AS good_lost,
    count(*) FILTER (removed_at = step AND toxic) AS toxic_lost,
    (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley
FROM fates
GROUP BY part, filter_order, step, letter
