-- Recency, frequency and monetary value of each customer with a policy, per date.
WITH totals AS (
    SELECT snapshot_date, customer_id, max(ordered_at) AS last_order_at,
           count(DISTINCT order_id) AS n_orders, sum(units) AS spent
    FROM $segmented_orders
    WHERE snapshot_date - order_day <= window_days
    GROUP BY ALL
)
SELECT s.*, n_orders IS NOT NULL AS active, last_order_at,
       coalesce(floor(date_diff('microsecond', last_order_at, snapshot_date::TIMESTAMP) / 864e8),
                window_days)::BIGINT AS recency_days,
       coalesce(n_orders, 0) AS frequency, coalesce(spent, 0) AS units,
       coalesce(spent, 0) / 1e4 AS monetary
FROM $dated_segments s
LEFT JOIN totals USING (snapshot_date, customer_id)
WHERE has_policy
