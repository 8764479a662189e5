WITH customers AS (
    SELECT segment, customer_id,
           sum(units) FILTER (order_day BETWEEN DATE '2023-01-01' AND DATE '2023-06-30') AS earlier,
           sum(units) FILTER (order_day BETWEEN DATE '2024-01-01' AND DATE '2024-06-30') AS later
    FROM $segmented_orders
    GROUP BY ALL
)
SELECT segment,
       CASE WHEN earlier IS NULL THEN 'gained' WHEN later IS NULL THEN 'lost'
            WHEN later > earlier THEN 'grew' WHEN later < earlier THEN 'shrank'
            ELSE 'flat' END AS change_kind,
       count(*) AS n_customers,
       coalesce(sum(earlier), 0) / 1e4 AS volume_before,
       coalesce(sum(later), 0) / 1e4 AS volume_after,
       (coalesce(sum(later), 0) - coalesce(sum(earlier), 0)) / 1e4 AS volume_change
FROM customers
WHERE coalesce(earlier, later) IS NOT NULL
GROUP BY segment, change_kind
