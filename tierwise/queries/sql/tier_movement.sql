WITH run_dates AS (
    SELECT unnest([DATE '2024-05-31', DATE '2024-06-15', DATE '2024-06-30']) AS snapshot_date
),
history AS (
    SELECT *, dense_rank() OVER (ORDER BY snapshot_date DESC) AS age
    FROM $rfm_snapshot JOIN $tier_order USING (tier)
)
SELECT n.customer_id, n.snapshot_date, n.customer_name, n.rep_name, n.is_active_rep, n.segment,
       n.tier, n.tier_rank, p.tier AS tier_prev,
       CASE WHEN p.tier IS NULL THEN 'new' WHEN n.tier_rank > p.tier_rank THEN 'up'
            WHEN n.tier_rank < p.tier_rank THEN 'down' ELSE 'stable' END AS movement
FROM history n
LEFT JOIN history p ON p.customer_id = n.customer_id AND p.age = 2
WHERE n.age = 1
