WITH customers AS $rfm_snapshot,
grid AS (
    SELECT rep_name, (DATE '2022-08-01' + to_months(unnest(range(23))::INT))::DATE AS order_month
    FROM (SELECT DISTINCT rep_name FROM customers)
),
sales AS (
    SELECT rep_name, date_trunc('month', order_day)::DATE AS order_month,
           customer_id, order_id, units
    FROM $segmented_orders JOIN customers USING (customer_id)
),
months AS (
    SELECT rep_name, order_month, count(DISTINCT customer_id) AS n_buyers,
           count(DISTINCT order_id) AS n_orders, coalesce(sum(units), 0) AS units
    FROM grid LEFT JOIN sales USING (rep_name, order_month)
    GROUP BY ALL
)
SELECT rep_name, order_month, n_buyers, n_orders, units / 1e4 AS volume,
       (units + lag(units, 1) OVER rep + lag(units, 2) OVER rep) / 1e4 AS volume_3m,
       lag(units, 12) OVER rep / 1e4 AS volume_last_year
FROM months
WINDOW rep AS (PARTITION BY rep_name ORDER BY order_month)
