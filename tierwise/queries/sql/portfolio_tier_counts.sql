SELECT tier, tier_position, count(*) AS n_customers
FROM $tier_movement JOIN $tier_order USING (tier)
WHERE segment IN ('wholesale', 'projects', 'trades')
GROUP BY ALL
