-- Converted order rows of customers that have a segment.
SELECT *
FROM $converted_orders
JOIN $dated_segments USING (snapshot_date, customer_id)
WHERE segment IS NOT NULL
