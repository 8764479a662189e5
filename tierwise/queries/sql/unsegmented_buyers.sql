SELECT customer_id,
       CASE WHEN n_entries IS NULL THEN 'no_entry' WHEN segment IS NULL THEN 'no_segment'
            ELSE 'no_policy' END AS reason,
       segment, count(DISTINCT order_id) AS n_orders, max(ordered_at) AS last_order_at,
       sum(units) / 1e4 AS volume
FROM $converted_orders LEFT JOIN $segment_load USING (customer_id)
WHERE has_policy IS NOT TRUE
GROUP BY ALL
