SELECT order_id, feed_id, changed_at, ordered_at, contact_id, currency_id, amount, rep_id, state,
       company_id, count(*) OVER (PARTITION BY order_id) AS n_versions
FROM $order_feed_ingest
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, feed_id DESC) = 1
