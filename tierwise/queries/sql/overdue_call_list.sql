SELECT rep_name,
       row_number() OVER (PARTITION BY rep_name ORDER BY units DESC, customer_id) AS list_position,
       customer_id, customer_name, segment, tier, monetary,
       recency_days - recency_limit AS days_overdue
FROM $scored_customers
WHERE is_active_rep AND tier IN ('FM', 'F', 'M')
QUALIFY list_position <= 20
