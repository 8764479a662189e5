-- Every customer with metrics, rep, percentiles, scores and tier, per date.
WITH measured AS (
    SELECT *, rep_name IN $active_reps AS is_active_rep
    FROM $dated_metrics JOIN $dated_reps USING (snapshot_date, customer_id)
)
SELECT * FROM $tiered_customers
