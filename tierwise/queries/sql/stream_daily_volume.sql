SELECT segment, order_day, count(*) AS n_orders, count(DISTINCT customer_id) AS n_buyers,
       count(*) FILTER (recorded_at > ordered_at + INTERVAL 24 HOUR) AS n_late,
       sum(units) / 1e4 AS volume
FROM (SELECT DISTINCT * FROM $segmented_orders)
GROUP BY segment, order_day
