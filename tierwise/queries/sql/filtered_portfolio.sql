WITH everyone AS $report_rows
SELECT customer_id,
       row_number() OVER (ORDER BY tier_rank DESC, units DESC, customer_id) AS list_position,
       customer_name, segment, tier, tier_prev, movement,
       period_recency, period_orders, period_volume
FROM everyone
WHERE segment IN ('wholesale', 'trades') AND tier IN ('RFM', 'RF', 'RM', 'FM', 'R')
  AND rep_name = (SELECT rep_name FROM everyone WHERE is_active_rep
                  GROUP BY rep_name ORDER BY count(*) DESC, rep_name LIMIT 1)
