SELECT count(DISTINCT nullif(rep_name, 'unassigned')) AS n_reps,
       count(nullif(rep_name, 'unassigned')) AS n_assigned,
       count(*) FILTER (rep_source = 'last_order') AS n_from_last_order, count(*) AS n_customers
FROM $customer_reps
