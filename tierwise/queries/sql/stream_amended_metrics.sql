WITH order_rows AS $order_upsert
SELECT customer_id, segment, active, recency_days, frequency, monetary FROM $dated_metrics
