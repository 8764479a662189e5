SELECT customer_id, rep_name,
       row_number() OVER (PARTITION BY rep_name ORDER BY tier_rank DESC, units DESC, customer_id)
           AS list_position,
       customer_name, segment, tier, tier_prev, movement,
       period_recency, period_orders, period_volume
FROM $report_rows
WHERE is_active_rep
