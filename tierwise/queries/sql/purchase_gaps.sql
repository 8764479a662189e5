-- Each purchase day of a customer with a policy, and the next one if there is any.
SELECT *, lead(order_day) OVER (PARTITION BY customer_id ORDER BY order_day) AS next_day,
       next_day - order_day AS gap
FROM (SELECT DISTINCT customer_id, segment, recency_limit, order_day
      FROM $dated_orders JOIN $dated_segments USING (snapshot_date, customer_id)
      WHERE has_policy)
