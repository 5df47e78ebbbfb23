-- Every raw document with its values typed, its ids resolved and its faults listed.
-- uses: raw_documents = feed_documents, name_keys
WITH forms AS (
    SELECT
        '(?:[1-9]\d{3}|0[1-9]\d\d|00[1-9]\d|000[1-9])-\d\d-\d\d' AS day,
        '^(' || day || ')$' AS date_form,
        '^(' || day || 'T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)(Z|[+-]\d\d:\d\d)?$' AS time_form,
        '^(-?\d+(\.\d+)?)$' AS amount_form,
        '^[\s\pZ]*(-?\d+)[\s\pZ]*$' AS id_form
), typed AS (
    SELECT
        d.*,
        k.name_norm AS client_key,
        try_cast(regexp_extract(dt_posted, time_form, 1) AS TIMESTAMP) AS posted,
        try_cast(regexp_extract(registrant.dt_updated, time_form, 1) AS TIMESTAMP) AS updated,
        try_cast(regexp_extract(termination_date, date_form, 1) AS DATE) AS ended,
        try_cast(regexp_extract(client.effective_date, date_form, 1) AS DATE) AS effective,
        try_cast(regexp_extract(income, amount_form, 1) AS DOUBLE) AS earned,
        try_cast(regexp_extract(expenses, amount_form, 1) AS DOUBLE) AS spent,
        try_cast(regexp_extract(client.id, id_form, 1) AS BIGINT) AS given_id,
        try_cast(regexp_extract(registrant.house_registrant_id, id_form, 1) AS BIGINT) AS house_id
    FROM forms, raw_documents d JOIN name_keys k ON k.name IS NOT DISTINCT FROM d.client.name
)
SELECT
    * REPLACE (posted AS dt_posted, ended AS termination_date, earned AS income, spent AS expenses),
    registrant.id AS registrant_id,
    coalesce(given_id, CASE WHEN client.name <> '' THEN
        -((('0x' || sha1('client|' || client_key)[:16])::UBIGINT % 9223372036854775808)::BIGINT)
    END) AS client_id,
    list_filter([
        CASE WHEN t.dt_posted IS NOT NULL AND posted IS NULL THEN 'dt_posted' END,
        CASE WHEN registrant.dt_updated IS NOT NULL AND updated IS NULL THEN 'dt_updated' END,
        CASE WHEN client.effective_date IS NOT NULL AND effective IS NULL THEN 'effective_date' END,
        CASE WHEN t.expenses IS NOT NULL AND spent IS NULL THEN 'expenses' END,
        CASE WHEN filing_uuid IS NULL THEN 'filing_uuid' END,
        CASE WHEN t.income IS NOT NULL AND earned IS NULL THEN 'income' END,
        CASE WHEN t.termination_date IS NOT NULL AND ended IS NULL THEN 'termination_date' END
    ], lambda fault: fault IS NOT NULL) AS faults
FROM typed t
