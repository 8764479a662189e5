SELECT customer_id, rep_name, rep_source FROM $dated_reps
