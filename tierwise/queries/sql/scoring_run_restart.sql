SELECT 'order_facts' AS table_name, snapshot_date AS as_of, count(*) AS n_rows,
       sum(units) / 1e4 AS total
FROM $segmented_orders
GROUP BY snapshot_date
UNION ALL (
    WITH run_dates AS (SELECT unnest([DATE '2024-06-15', DATE '2024-06-30']) AS snapshot_date)
    SELECT 'rfm_snapshots', snapshot_date, count(*), sum(units) / 1e4
    FROM $dated_metrics GROUP BY snapshot_date
    UNION ALL
    SELECT 'rep_thresholds', snapshot_date, count(*), sum(threshold::DECIMAL(38, 6))::DOUBLE
    FROM $rep_thresholds GROUP BY snapshot_date
)
