SELECT company_id,
       CASE WHEN state IS NULL OR state NOT IN ('sale', 'done') THEN 'not_confirmed'
            WHEN company_id NOT IN (1, 5) THEN 'other_company'
            WHEN ordered_at IS NULL THEN 'no_time'
            WHEN age < 0 THEN 'future'
            WHEN age > (SELECT coalesce(max(window_days), -1) FROM segment_policy) THEN 'too_old'
            WHEN o.contact_id IS NULL THEN 'no_contact'
            WHEN segment IS NULL THEN 'no_segment'
            WHEN NOT has_policy THEN 'no_policy'
            WHEN age > window_days THEN 'before_window'
            ELSE 'scored' END AS outcome,
       count(*) AS n_rows, count(DISTINCT order_id) AS n_orders
FROM (SELECT *, DATE '2024-06-30' - ordered_at::DATE AS age FROM sales_orders) o
LEFT JOIN contacts c ON c.contact_id = o.contact_id
LEFT JOIN $dated_segments ON customer_id = coalesce(c.parent_id, o.contact_id)
GROUP BY company_id, outcome
