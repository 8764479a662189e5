SELECT segment, r_score, f_score, m_score, count(*) AS n_customers,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY segment) AS customer_percent,
       avg(recency_days) AS mean_recency, avg(frequency) AS mean_frequency,
       sum(units) / 1e4 AS volume
FROM $scored_customers
WHERE active
GROUP BY segment, r_score, f_score, m_score
