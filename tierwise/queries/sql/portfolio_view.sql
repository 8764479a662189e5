SELECT * EXCLUDE (snapshot_date, tier_rank, units) FROM $report_rows
