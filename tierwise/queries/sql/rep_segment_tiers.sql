SELECT rep_name, segment, tier, tier_position, count(*) AS n_customers
FROM $rfm_snapshot JOIN $tier_order USING (tier)
WHERE is_active_rep
GROUP BY ALL
