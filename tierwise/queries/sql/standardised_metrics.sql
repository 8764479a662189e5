-- The logarithms of active customers' metrics, standardised.
WITH logs AS (
    SELECT customer_id, ln(recency_days + 2) AS r, ln(frequency) AS f,
           ln(1 + greatest(monetary, 0)) AS m
    FROM $customer_metrics WHERE active
)
SELECT customer_id, (r - avg(r) OVER ()) / stddev_pop(r) OVER (),
       (f - avg(f) OVER ()) / stddev_pop(f) OVER (),
       (m - avg(m) OVER ()) / stddev_pop(m) OVER ()
FROM logs
