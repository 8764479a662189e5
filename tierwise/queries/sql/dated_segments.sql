-- Each customer's last entry in the segment list, per date.
SELECT snapshot_date, customer_id, customer_name, e.segment,
       count(*) OVER (PARTITION BY snapshot_date, customer_id) AS n_entries,
       p.segment IS NOT NULL AS has_policy,
       window_days::BIGINT AS window_days, recency_limit::BIGINT AS recency_limit, frequency_cut
FROM customer_segments e
JOIN run_dates ON loaded_on <= snapshot_date
LEFT JOIN segment_policy p ON p.segment = e.segment
WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY snapshot_date, customer_id ORDER BY entry_id DESC) = 1
