-- Each buyer's repeat purchases, days from first to last purchase, and days since the first.
SELECT customer_id, segment, count(gap), max(order_day) - min(order_day),
       DATE '2024-06-30' - min(order_day)
FROM $purchase_gaps GROUP BY ALL
