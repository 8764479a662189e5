SELECT order_id, ordered_at, contact_id, customer_id, currency_id, amount, rep_id, company_id
FROM $dated_orders
