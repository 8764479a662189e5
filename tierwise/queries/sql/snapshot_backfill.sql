WITH run_dates AS $twice_monthly_dates
SELECT * FROM $rfm_snapshot
