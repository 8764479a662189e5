WITH run_dates AS (SELECT DATE '2024-05-31' AS snapshot_date),
t AS (
    WITH order_rows AS (SELECT * FROM sales_orders WHERE recorded_at < TIMESTAMP '2024-06-01')
    SELECT * FROM $rfm_snapshot
),
n AS $rfm_snapshot
SELECT customer_id, n.segment, t.recency_days AS recency_then, n.recency_days AS recency_now,
       t.frequency AS frequency_then, n.frequency AS frequency_now,
       t.monetary AS monetary_then, n.monetary AS monetary_now,
       t.tier AS tier_then, n.tier AS tier_now
FROM t JOIN n USING (customer_id)
WHERE (t.recency_days, t.frequency, t.monetary, t.tier)
   <> (n.recency_days, n.frequency, n.monetary, n.tier)
