WITH edits AS (SELECT * EXCLUDE (feed_id, changed_at, n_versions) FROM $stream_feed_upsert)
SELECT *, if(order_id IN (SELECT order_id FROM sales_orders), 'updated', 'inserted') AS origin
FROM edits
UNION ALL
SELECT DISTINCT * EXCLUDE (recorded_at), 'kept' FROM sales_orders ANTI JOIN edits USING (order_id)
