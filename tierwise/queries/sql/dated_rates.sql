-- The rate of each currency, per date.
SELECT snapshot_date, currency_id, rate_id, rate_date, coalesce(nullif(rate, 0), 1) AS rate,
       currency_id = (SELECT min(currency_id) FROM currencies WHERE code = 'GTQ') AS is_target
FROM fx_rates
JOIN run_dates ON rate_date <= snapshot_date
WHERE currency_id IS NOT NULL AND company_id IN (1, 5)
QUALIFY row_number() OVER (
    PARTITION BY snapshot_date, currency_id ORDER BY rate_date DESC, rate_id DESC) = 1
