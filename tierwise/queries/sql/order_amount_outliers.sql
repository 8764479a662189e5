SELECT order_id, customer_id, units / 1e4 AS amount,
       median(units::DOUBLE) OVER buyer / 1e4 AS median_amount, count(*) OVER buyer AS n_orders
FROM (SELECT DISTINCT order_id, customer_id, units FROM $segmented_orders WHERE units > 0)
WINDOW buyer AS (PARTITION BY customer_id)
QUALIFY n_orders >= 5 AND units > 20 * median(units::DOUBLE) OVER buyer
