SELECT customer_id, customer_name, segment, n_entries, has_policy FROM $dated_segments
