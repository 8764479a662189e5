-- What each customer bought during each of its steps between snapshots.
SELECT s.*, coalesce(sum(units), 0) / 1e4 AS earned
FROM $tier_steps s LEFT JOIN $segmented_orders o
  ON o.customer_id = s.customer_id AND order_day > earlier AND order_day <= later
GROUP BY ALL
