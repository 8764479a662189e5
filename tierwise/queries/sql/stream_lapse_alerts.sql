SELECT customer_id, order_day AS last_purchase, segment, next_day AS returned_on,
       coalesce(next_day, DATE '2024-06-30') - order_day AS silent_days
FROM $purchase_gaps
WHERE silent_days > recency_limit
