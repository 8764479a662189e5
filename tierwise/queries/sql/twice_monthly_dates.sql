-- The 15th and the last day of each month from January to June 2024.
SELECT unnest([make_date(2024, m, 15), last_day(make_date(2024, m, 1))]) AS snapshot_date
FROM range(1, 7) months(m)
