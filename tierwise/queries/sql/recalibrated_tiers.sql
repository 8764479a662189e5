WITH retiered AS (
    SELECT customer_id, segment, coalesce(suggested_limit, s.recency_limit) AS new_limit, tier,
           if(active,
              coalesce(nullif(if(recency_days <= new_limit, 'R', '') || f || m, ''), 'other'),
              'inactive') AS new_tier
    FROM $scored_customers s LEFT JOIN $purchase_cycles USING (segment)
)
SELECT retiered.*, ['down', 'stable', 'up'][2 + sign(b.tier_rank - a.tier_rank)] AS movement
FROM retiered
JOIN $tier_order a ON a.tier = retiered.tier
JOIN $tier_order b ON b.tier = new_tier
