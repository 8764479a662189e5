SELECT customer_id, segment, r_pct, f_pct, m_pct FROM $scored_customers
