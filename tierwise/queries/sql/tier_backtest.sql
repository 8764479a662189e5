WITH march AS (
    WITH run_dates AS (SELECT DATE '2024-03-31' AS snapshot_date) SELECT * FROM $rfm_snapshot
),
later AS (
    SELECT customer_id, order_id, units FROM $segmented_orders
    WHERE order_day BETWEEN DATE '2024-04-01' AND DATE '2024-06-29'
)
SELECT segment, tier, count(DISTINCT march.customer_id) AS n_customers,
       count(DISTINCT later.customer_id) AS n_returned,
       100 * n_returned / n_customers AS return_percent, count(DISTINCT order_id) AS n_orders,
       coalesce(sum(units), 0) / 1e4 AS volume, volume / n_customers AS volume_per_customer
FROM march LEFT JOIN later USING (customer_id)
GROUP BY segment, tier
