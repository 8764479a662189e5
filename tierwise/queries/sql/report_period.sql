-- The days that have order facts, and the default report period.
SELECT coalesce(min(order_day), DATE '2024-06-30' - 720) AS first_date,
       coalesce(max(order_day), DATE '2024-06-30') AS last_date,
       least(greatest(first_date, DATE '2024-06-30' - 365), last_date) AS period_from,
       last_date AS period_to
FROM $segmented_orders
