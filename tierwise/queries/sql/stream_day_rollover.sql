WITH run_dates AS (SELECT max(recorded_at)::DATE AS snapshot_date FROM order_rows)
SELECT customer_id, snapshot_date, rep_name, segment, recency_days, frequency, monetary,
       r_score, f_score, m_score, tier
FROM $rfm_snapshot
