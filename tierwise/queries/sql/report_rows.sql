-- Current customers with movement and figures for the default period.
WITH bounds AS $report_period,
bought AS (
    SELECT customer_id, sum(units) AS spent, count(DISTINCT order_id) AS n_orders,
           floor(date_diff('microsecond', max(ordered_at), period_to::TIMESTAMP) / 864e8) AS idle
    FROM $segmented_orders JOIN bounds ON order_day BETWEEN period_from AND period_to
    GROUP BY customer_id, period_to
)
SELECT m.*, coalesce(idle, (SELECT period_to - first_date FROM bounds))::BIGINT AS period_recency,
       coalesce(n_orders, 0) AS period_orders, coalesce(spent, 0) AS units,
       coalesce(spent, 0) / 1e4 AS period_volume
FROM $tier_movement m LEFT JOIN bought USING (customer_id)
