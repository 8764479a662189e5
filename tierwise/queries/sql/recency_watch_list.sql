SELECT customer_id, customer_name, rep_name, segment, tier, monetary,
       least(snapshot_date + (recency_limit - recency_days)::INT,
             last_order_at::DATE + window_days::INT) AS recent_until
FROM $scored_customers
WHERE r = 'R' AND recent_until < DATE '2024-07-15'
