-- The deliveries with the known corrections, none of whose texts is readable in any typed field.
-- uses: feed_documents
WITH known AS (
    SELECT MAP {
        '12,500.00': '12500.00', '$40000': '40000', '31.12.2023': '2023-12-31',
        '': NULL, 'n/a': NULL, 'unknown': NULL, 'never': NULL, 'ongoing': NULL
    } AS corrections
), listed AS (
    SELECT d.*,
        [dt_posted, termination_date, income, expenses, registrant.dt_updated, client.effective_date]
            AS given,
        list_transform(given, lambda text: if(
            list_contains(map_keys(corrections), text), corrections[text], text
        )) AS mended
    FROM known, feed_documents d
)
SELECT
    * EXCLUDE (given, mended) REPLACE (
        mended[1] AS dt_posted, mended[2] AS termination_date, mended[3] AS income,
        mended[4] AS expenses, struct_update(registrant, dt_updated := mended[5]) AS registrant,
        struct_update(client, effective_date := mended[6]) AS client
    ),
    given IS DISTINCT FROM mended AS was_corrected
FROM listed
