WITH run_dates AS $twice_monthly_dates,
kept AS (SELECT *, threshold::DECIMAL(30, 5) AS rounded FROM $rep_thresholds),
steps AS (
    SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_date
    FROM kept GROUP BY snapshot_date
)
SELECT n.* EXCLUDE (rounded), previous_date, p.threshold AS threshold_prev,
       p.n_active AS n_active_prev, (n.rounded - p.rounded)::DOUBLE AS threshold_change,
       100 * threshold_change / nullif(abs(p.rounded), 0)::DOUBLE AS change_percent,
       coalesce(['down', 'stable', 'up'][sign(threshold_change) + 2], 'new') AS movement
FROM kept n
JOIN steps ON steps.snapshot_date = n.snapshot_date
LEFT JOIN kept p
       ON (p.snapshot_date, p.rep_name, p.segment) = (previous_date, n.rep_name, n.segment)
