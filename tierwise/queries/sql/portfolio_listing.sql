SELECT customer_id,
       row_number() OVER (ORDER BY tier_rank DESC, units DESC, customer_id) AS list_position,
       customer_name, rep_name, segment, tier, tier_prev, movement, period_recency, period_orders,
       if(units < 0, 'Q-', 'Q') || format('{:,}', round_even(abs(period_volume), 0)::BIGINT)
           AS volume_text
FROM $report_rows
