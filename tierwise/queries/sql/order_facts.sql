SELECT order_id, customer_id, ordered_at, units / 1e4 AS amount, segment FROM $segmented_orders
