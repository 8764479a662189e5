WITH b AS (WITH order_rows AS (SELECT DISTINCT * FROM sales_orders) SELECT * FROM $rfm_snapshot),
     a AS (WITH order_rows AS $order_upsert SELECT * FROM $rfm_snapshot)
SELECT customer_id, b.rep_name AS rep_before, a.rep_name AS rep_after,
       b.recency_days AS recency_before, a.recency_days AS recency_after,
       b.frequency AS frequency_before, a.frequency AS frequency_after,
       b.monetary AS monetary_before, a.monetary AS monetary_after,
       b.tier AS tier_before, a.tier AS tier_after
FROM b JOIN a USING (customer_id)
WHERE (b.rep_name, b.recency_days, b.frequency, b.monetary, b.tier)
   <> (a.rep_name, a.recency_days, a.frequency, a.monetary, a.tier)
