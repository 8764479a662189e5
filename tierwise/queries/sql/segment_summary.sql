SELECT segment, window_days, recency_limit,
       count(*) FILTER (active) AS n_active, count(*) FILTER (NOT active) AS n_inactive,
       count(*) FILTER (r = 'R') AS n_recent, 100 * n_recent / count(*) AS recent_percent,
       count(*) FILTER (m = 'M') AS n_high_monetary,
       100 * n_high_monetary / count(*) AS high_monetary_percent
FROM $scored_customers
GROUP BY segment, window_days, recency_limit
