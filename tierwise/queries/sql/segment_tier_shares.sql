SELECT segment, tier, tier_position, count(*) AS n_customers,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY segment) AS share_percent
FROM $rfm_snapshot JOIN $tier_order USING (tier)
GROUP BY segment, tier, tier_position
