SELECT o.currency_id, code,
       CASE WHEN o.currency_id IS NULL THEN 'no_currency' WHEN r.rate_id IS NULL THEN 'no_quote'
            WHEN coalesce(entered.rate, 0) = 0 THEN 'blank_quote'
            WHEN snapshot_date - r.rate_date > 31 THEN 'stale' ELSE 'quoted' END AS rate_status,
       snapshot_date - r.rate_date AS rate_age_days, count(*) AS n_rows, sum(units) / 1e4 AS volume
FROM $converted_orders o
LEFT JOIN currencies c ON c.currency_id = o.currency_id
LEFT JOIN $latest_rates r ON r.currency_id = o.currency_id
LEFT JOIN fx_rates entered ON entered.rate_id = r.rate_id
GROUP BY ALL
