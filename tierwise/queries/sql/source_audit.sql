SELECT unnest(['repeated_order', 'missing_time', 'missing_amount',
               'unknown_contact', 'unknown_rep', 'unknown_currency']) AS check_name,
       count(*) AS n_rows,
       unnest([count(*) - count(DISTINCT order_id), count(*) - count(ordered_at),
               count(*) - count(amount), count(o.contact_id) - count(c.contact_id),
               count(o.rep_id) - count(r.rep_id), count(o.currency_id) - count(m.currency_id)])
           AS n_failed
FROM sales_orders o
LEFT JOIN contacts c ON c.contact_id = o.contact_id
LEFT JOIN reps r ON r.rep_id = o.rep_id
LEFT JOIN currencies m ON m.currency_id = o.currency_id
UNION ALL
SELECT unnest(['unknown_parent', 'nested_parent']), count(*),
       unnest([count(c.parent_id) - count(p.contact_id),
               count(*) FILTER (p.parent_id <> p.contact_id)])
FROM contacts c LEFT JOIN contacts p ON p.contact_id = c.parent_id
UNION ALL
SELECT unnest(['repeated_customer', 'no_policy']), count(*),
       unnest([count(customer_id) - count(DISTINCT customer_id), count(*) - count(window_days)])
FROM customer_segments LEFT JOIN segment_policy USING (segment)
