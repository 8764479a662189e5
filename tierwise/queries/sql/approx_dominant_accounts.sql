SELECT company_id, customer_id, count(*) AS n_rows,
       (sum(count(*)) OVER (PARTITION BY company_id))::BIGINT AS company_rows
FROM $confirmed_orders
GROUP BY company_id, customer_id
QUALIFY n_rows * 500 >= company_rows
