-- The order rows in each date's lookback.
SELECT *
FROM $credited_sales
JOIN (SELECT *, snapshot_date - (SELECT max(window_days) FROM segment_policy) AS since
      FROM run_dates)
  ON order_day BETWEEN since AND snapshot_date
