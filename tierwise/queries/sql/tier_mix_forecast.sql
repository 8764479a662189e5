WITH RECURSIVE customers AS $rfm_snapshot,
transitions AS MATERIALIZED $tier_transitions,
states AS (
    SELECT segment, unnest((SELECT list(tier) FROM $tier_order)) AS tier
    FROM (SELECT DISTINCT segment FROM customers)
),
forecast AS (
    SELECT segment, tier, 0::BIGINT AS steps_ahead, count(*)::DOUBLE AS expected
    FROM customers GROUP BY segment, tier
    UNION ALL
    SELECT f.segment, coalesce(tier_to, tier), steps_ahead + 1,
           sum(expected * coalesce(probability, 1) ORDER BY tier_position)
    FROM forecast f
    JOIN $tier_order USING (tier)
    LEFT JOIN transitions t ON t.segment = f.segment AND tier_from = tier
    WHERE steps_ahead < 24
    GROUP BY ALL
)
SELECT segment, tier, steps_ahead, coalesce(expected, 0) AS expected_customers
FROM (SELECT *, unnest(range(25)) AS steps_ahead FROM states)
LEFT JOIN forecast USING (segment, tier, steps_ahead)
