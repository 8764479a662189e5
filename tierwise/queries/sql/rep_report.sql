WITH everyone AS $tier_movement,
chosen AS (
    SELECT *, coalesce(period_volume, 0) AS spent
    FROM everyone LEFT JOIN $period_metrics USING (customer_id)
    WHERE rep_name = coalesce((SELECT rep_name FROM everyone WHERE is_active_rep
                               GROUP BY rep_name ORDER BY count(*) DESC, rep_name LIMIT 1),
                              'unassigned')
)
SELECT customer_id,
       row_number() OVER (ORDER BY tier_rank DESC, spent DESC, customer_id) AS list_position,
       customer_name AS customer, segment, tier, tier_prev AS previous_tier, movement,
       coalesce(period_recency, (SELECT DATE '2024-03-31' - first_date FROM $report_period))
           AS recency_days,
       coalesce(period_orders, 0) AS orders,
       if(spent < 0, 'Q-', 'Q') || format('{:,}', round_even(abs(spent), 0)::BIGINT) AS volume
FROM chosen
