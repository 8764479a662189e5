SELECT customer_id, segment, last_order_at, recency_days, frequency, monetary
FROM $dated_metrics
WHERE active
