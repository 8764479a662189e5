SELECT company_id, days_waited, count(DISTINCT order_id) AS n_orders,
       count(DISTINCT order_id) FILTER (recorded_at::DATE - ordered_at::DATE <= days_waited)
           AS n_entered,
       100 * n_entered / n_orders AS entered_percent
FROM (SELECT *, unnest([0, 1, 3, 7, 15, 30, 60, 90])::BIGINT AS days_waited FROM sales_orders)
WHERE state IN ('sale', 'done') AND company_id IN (1, 5) AND ordered_at < TIMESTAMP '2024-07-01'
GROUP BY company_id, days_waited
