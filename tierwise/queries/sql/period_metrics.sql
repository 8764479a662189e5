SELECT customer_id, sum(units) / 1e4 AS period_volume, count(DISTINCT order_id) AS period_orders,
       floor(date_diff('microsecond', max(ordered_at), TIMESTAMP '2024-03-31') / 864e8)::BIGINT
           AS period_recency
FROM $segmented_orders
WHERE order_day BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
GROUP BY customer_id
