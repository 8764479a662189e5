SELECT customer_id, segment, window_days, active, last_order_at, recency_days, frequency, monetary
FROM $dated_metrics
