SELECT segment, tier_from, tier_to, count(*) AS n_transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY segment, tier_from) AS probability
FROM $tier_steps
GROUP BY segment, tier_from, tier_to
