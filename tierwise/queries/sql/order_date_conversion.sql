WITH facts AS (SELECT DISTINCT * FROM $segmented_orders),
daily AS (
    WITH run_dates AS (SELECT DISTINCT order_day AS snapshot_date FROM facts)
    SELECT * FROM $dated_rates
)
SELECT order_id, customer_id,
       coalesce(s.rate, 1) AS source_rate, coalesce(t.rate, 1) AS target_rate,
       floor(coalesce(amount, 0) * target_rate / source_rate * 10000 + 0.5) / 1e4 AS amount_dated,
       units / 1e4 AS amount_latest
FROM facts
LEFT JOIN daily s ON s.snapshot_date = order_day AND s.currency_id = facts.currency_id
LEFT JOIN daily t ON t.snapshot_date = order_day AND t.is_target
