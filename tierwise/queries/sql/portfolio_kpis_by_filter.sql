SELECT rep_name, segment, tier, count(*) AS n_customers,
       count(*) FILTER (period_orders > 0) AS n_buyers,
       100 * n_buyers / nullif(n_customers, 0) AS buyer_percent,
       count(*) FILTER (tier = 'RFM') AS n_top,
       100 * n_top / nullif(n_customers, 0) AS top_percent,
       count(*) FILTER (movement = 'up') AS n_up, coalesce(sum(units), 0) / 1e4 AS volume
FROM $report_rows
GROUP BY CUBE (rep_name, segment, tier)
