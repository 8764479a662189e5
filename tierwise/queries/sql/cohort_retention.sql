WITH months AS (
    SELECT DISTINCT segment, customer_id, date_trunc('month', order_day)::DATE AS order_month
    FROM $credited_sales JOIN $dated_segments USING (customer_id)
    WHERE has_policy AND order_day <= snapshot_date
),
visits AS (
    SELECT *, min(order_month) OVER (PARTITION BY customer_id) AS cohort_month,
           date_diff('month', cohort_month, order_month) AS months_since
    FROM months
),
grid AS (
    SELECT segment, cohort_month, count(DISTINCT customer_id) AS cohort_size,
           unnest(range(date_diff('month', cohort_month, DATE '2024-06-30') + 1)) AS months_since
    FROM visits
    GROUP BY segment, cohort_month
)
SELECT segment, cohort_month, months_since, cohort_size, count(customer_id) AS n_buyers,
       100 * count(customer_id) / cohort_size AS retained_percent
FROM grid LEFT JOIN visits USING (segment, cohort_month, months_since)
GROUP BY segment, cohort_month, months_since, cohort_size
