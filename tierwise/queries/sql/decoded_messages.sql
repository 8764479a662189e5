-- Each distinct message with its decoded fields, and the first check that it fails.
WITH documents AS (
    SELECT DISTINCT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS doc FROM order_feed
),
fields AS (
    SELECT *, doc ->> 'date_order' AS written_at,
           list_transform(
               [doc -> 'partner_id', doc -> 'currency_id', doc -> 'user_id', doc -> 'company_id'],
               lambda link: {
                   'id': try_cast(
                       regexp_extract(coalesce(link -> 0, link)::VARCHAR, '^-?\d+\z') AS BIGINT),
                   'name': CASE WHEN json_type(link -> 1) = 'VARCHAR' THEN link ->> 1 END
               }) AS links
    FROM documents
)
SELECT feed_id, changed_at,
       try_cast(regexp_extract((doc -> 'id')::VARCHAR, '^-?\d+\z') AS BIGINT) AS order_id,
       CASE WHEN regexp_full_match(written_at, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
                 OR regexp_full_match(written_at, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(Z|[+-]\d\d:\d\d)')
            THEN try_strptime(replace(written_at[:19], 'T', ' '), '%Y-%m-%d %H:%M:%S')
                 - to_minutes(coalesce(
                     try_cast(written_at[20:22] AS INT) * 60
                     + try_cast(written_at[20] || written_at[24:25] AS INT), 0))
       END AS ordered_at,
       links[1].id AS contact_id, if(contact_id IS NULL, NULL, links[1].name) AS contact_name,
       links[2].id AS currency_id, if(currency_id IS NULL, NULL, links[2].name) AS currency_name,
       CASE WHEN json_type(doc -> 'amount_untaxed') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                 AND isfinite(try_cast(doc ->> 'amount_untaxed' AS DOUBLE))
            THEN (doc ->> 'amount_untaxed')::DOUBLE
            WHEN coalesce((doc -> 'amount_untaxed')::VARCHAR, 'null') IN ('null', 'false') THEN 0
       END AS amount,
       links[3].id AS rep_id, if(rep_id IS NULL, NULL, links[3].name) AS rep_name,
       CASE WHEN json_type(doc -> 'state') = 'VARCHAR' THEN doc ->> 'state' END AS state,
       links[4].id AS company_id,
       CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'not_json'
            WHEN order_id IS NULL THEN 'bad_id'
            WHEN ordered_at IS NULL THEN 'bad_date'
            WHEN amount IS NULL THEN 'bad_amount' END AS reason,
       payload
FROM fields
