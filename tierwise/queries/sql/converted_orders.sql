-- The lookback's order rows with their amount in ten-thousandths of the reporting currency.
WITH rates AS $dated_rates
SELECT o.*,
       floor(coalesce(amount, 0) * coalesce(t.rate, 1) / coalesce(s.rate, 1) * 10000 + 0.5)::HUGEINT
           AS units
FROM $dated_orders o
LEFT JOIN rates s ON s.snapshot_date = o.snapshot_date AND s.currency_id = o.currency_id
LEFT JOIN rates t ON t.snapshot_date = o.snapshot_date AND t.is_target
