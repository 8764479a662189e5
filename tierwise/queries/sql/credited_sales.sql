-- Confirmed order rows of any date, with their customer.
SELECT o.*, ordered_at::DATE AS order_day, coalesce(c.parent_id, o.contact_id) AS customer_id
FROM order_rows o
LEFT JOIN contacts c ON c.contact_id = o.contact_id
WHERE state IN ('sale', 'done') AND company_id IN (1, 5) AND o.contact_id IS NOT NULL
