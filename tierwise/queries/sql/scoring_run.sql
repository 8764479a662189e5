WITH facts AS $order_facts
SELECT 'segments' AS stage, count(*) AS n_rows FROM $segment_load
UNION ALL SELECT 'active_reps', count(*) FROM $active_reps
UNION ALL SELECT 'raw_orders', count(*) FROM sales_orders
    WHERE state IN ('sale', 'done') AND company_id IN (1, 5)
      AND DATE '2024-06-30' - ordered_at::DATE
          BETWEEN 0 AND (SELECT max(window_days) FROM segment_policy)
UNION ALL SELECT 'segmented_orders', count(*) FROM facts
UNION ALL SELECT 'rfm_snapshots', count(*) FROM $rfm_snapshot
UNION ALL SELECT 'order_facts', count(*) FROM facts
UNION ALL SELECT 'rep_thresholds', count(*) FROM $rep_thresholds
