SELECT snapshot_date, customer_id, customer_name, rep_name, is_active_rep, segment, window_days,
       active, recency_days, frequency, monetary, r_score, f_score, m_score, tier
FROM $scored_customers
