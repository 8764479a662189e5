SELECT segment, count(*) AS n_gaps, quantile_cont(gap::DOUBLE, 0.5) AS p50,
       quantile_cont(gap::DOUBLE, 0.75) AS p75, quantile_cont(gap::DOUBLE, 0.9) AS p90,
       list(gap ORDER BY gap)[(9 * count(*) + 9) // 10] AS suggested_limit, recency_limit,
       100 * count(*) FILTER (gap <= recency_limit) / count(*) AS covered_percent
FROM $purchase_gaps
WHERE gap IS NOT NULL
GROUP BY segment, recency_limit
