WITH customers AS $rfm_snapshot,
choices AS (
    SELECT 'rep' AS facet, rep_name AS option_value, 0 AS place FROM customers WHERE is_active_rep
    UNION SELECT 'segment', segment, 0 FROM customers
    UNION SELECT 'tier', tier, tier_position FROM customers JOIN $tier_order USING (tier)
)
SELECT facet, option_value,
       row_number() OVER (PARTITION BY facet ORDER BY place, option_value) AS list_position
FROM choices
