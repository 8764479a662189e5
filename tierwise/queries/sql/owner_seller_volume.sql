SELECT owners.rep_name AS owner_rep,
       coalesce(nullif(sellers.rep_name, ''), 'unassigned') AS seller_rep,
       count(DISTINCT order_id) AS n_orders, count(DISTINCT customer_id) AS n_customers,
       sum(units) / 1e4 AS volume,
       100 * n_orders / sum(count(DISTINCT order_id)) OVER (PARTITION BY owner_rep) AS order_percent
FROM $segmented_orders
JOIN $customer_reps owners USING (customer_id)
LEFT JOIN reps sellers USING (rep_id)
GROUP BY owner_rep, seller_rep
