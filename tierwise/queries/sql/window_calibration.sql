WITH gaps AS (
    SELECT *, lead(order_day) OVER (PARTITION BY customer_id ORDER BY order_day) - order_day AS gap
    FROM (SELECT DISTINCT customer_id, segment, window_days, order_day
          FROM $credited_sales JOIN $dated_segments USING (customer_id)
          WHERE segment IS NOT NULL AND order_day <= snapshot_date)
),
measured AS (
    SELECT segment, window_days, count(*) AS n_gaps,
           DATE '2024-06-30' - min(order_day) AS history_days,
           list(gap ORDER BY gap)[(90 * count(*) + 99) // 100] AS cycle_days,
           list(gap ORDER BY gap)[(99 * count(*) + 99) // 100] AS return_days,
           (greatest(return_days, 4 * cycle_days) + 29) // 30 * 30 AS wanted,
           100 * sum((gap <= window_days)::INT) / count(*) AS covered_percent
    FROM gaps
    WHERE gap IS NOT NULL
    GROUP BY segment, window_days
)
SELECT segment, n_gaps, history_days, cycle_days, return_days,
       least(wanted, history_days) AS suggested_window_days,
       wanted > history_days AS limited_by_history, n_gaps < 100 AS thin_evidence,
       window_days, covered_percent
FROM measured
