-- Each listed customer's rep, per date.
WITH latest AS (
    SELECT * FROM $dated_orders
    QUALIFY row_number() OVER (
        PARTITION BY snapshot_date, customer_id ORDER BY ordered_at DESC, order_id) = 1
)
SELECT snapshot_date, customer_id,
       coalesce(own.rep_name, seller.rep_name, 'unassigned') AS rep_name,
       CASE WHEN own.rep_name IS NOT NULL THEN 'own'
            WHEN seller.rep_name IS NOT NULL THEN 'last_order'
            ELSE 'none' END AS rep_source
FROM $dated_segments
LEFT JOIN latest USING (snapshot_date, customer_id)
LEFT JOIN contacts c ON c.contact_id = customer_id
LEFT JOIN reps own ON own.rep_id = c.rep_id AND own.rep_name <> ''
LEFT JOIN reps seller ON seller.rep_id = latest.rep_id AND seller.rep_name <> ''
