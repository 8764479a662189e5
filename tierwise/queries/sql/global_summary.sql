SELECT tier, row_number() OVER (ORDER BY count(*) DESC, tier_position) AS list_position,
       count(*) AS n_customers, 100 * count(*) / sum(count(*)) OVER () AS share_percent,
       (sum(count(*)) OVER ())::BIGINT AS total_customers,
       (sum(count(*) FILTER (active)) OVER ())::BIGINT AS total_active,
       (sum(count(*) FILTER (NOT active)) OVER ())::BIGINT AS total_inactive
FROM $rfm_snapshot JOIN $tier_order USING (tier)
GROUP BY tier, tier_position
