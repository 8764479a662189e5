SELECT customer_id, rep_name, segment, r_score, f_score, m_score, tier FROM $scored_customers
