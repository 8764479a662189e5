-- Every buyer, with its segment if that has a policy.
SELECT DISTINCT customer_id, CASE WHEN has_policy THEN segment END
FROM $confirmed_orders LEFT JOIN $segment_load USING (customer_id)
