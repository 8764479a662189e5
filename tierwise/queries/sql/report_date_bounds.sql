SELECT *, (SELECT max(snapshot_date) FROM $tier_movement) AS snapshot_date FROM $report_period
