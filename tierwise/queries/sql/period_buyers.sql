-- Exact orders and buyers per segment in every range of the last twelve months.
WITH months AS (SELECT (DATE '2023-07-01' + to_months(n::INT))::DATE AS first_day
                FROM range(12) steps(n))
SELECT segment, a.first_day, last_day(b.first_day),
       count(DISTINCT order_id), count(DISTINCT customer_id)
FROM $segmented_orders
JOIN months a ON a.first_day <= order_day
JOIN months b ON last_day(b.first_day) >= order_day
GROUP BY ALL
