SELECT coalesce(root_id, customer_id) AS group_id, count(DISTINCT customer_id) AS n_customers,
       floor(date_diff('microsecond', max(ordered_at), TIMESTAMP '2024-06-30') / 864e8)::BIGINT
           AS recency_days,
       count(DISTINCT order_id) AS frequency, sum(units) / 1e4 AS monetary
FROM $converted_orders LEFT JOIN $account_roots USING (contact_id)
GROUP BY group_id
