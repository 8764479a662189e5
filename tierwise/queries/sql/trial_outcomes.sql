-- What the customers who were active at the end of March bought in the next 90 days.
WITH march AS (
    WITH run_dates AS (SELECT DATE '2024-03-31' AS snapshot_date) FROM $customer_metrics
),
later AS (
    SELECT customer_id, sum(units) / 1e4 AS volume FROM $segmented_orders
    WHERE order_day BETWEEN DATE '2024-04-01' AND DATE '2024-06-29' GROUP BY customer_id
)
SELECT *, volume IS NOT NULL AS repurchased, greatest(volume, 0) AS actual_volume
FROM march LEFT JOIN later USING (customer_id) WHERE active ORDER BY customer_id
