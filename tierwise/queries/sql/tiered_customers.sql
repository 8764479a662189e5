-- The rows of `measured` with scores and tier. Spend reaches the interpolated 0.6 quantile exactly
-- when its last tie is at or past the quantile's position.
SELECT *,
       1 + len(list_filter([0.2, 0.4, 0.6, 0.8], lambda edge: r_pct > edge)) AS r_score,
       1 + len(list_filter([0.2, 0.4, 0.6, 0.8], lambda edge: f_pct > edge)) AS f_score,
       1 + len(list_filter([0.2, 0.4, 0.6, 0.8], lambda edge: m_pct > edge)) AS m_score,
       if(active AND recency_days <= recency_limit, 'R', '') AS r,
       if(active AND f_pct >= frequency_cut, 'F', '') AS f,
       if(active AND last_tie_index * 10 >= last_index * 6, 'M', '') AS m,
       if(active, coalesce(nullif(r || f || m, ''), 'other'), 'inactive') AS tier
FROM $ranked_customers
