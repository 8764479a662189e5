WITH calendar AS (
    SELECT *, lead(snapshot_date) OVER (ORDER BY snapshot_date) AS next_date
    FROM $twice_monthly_dates
),
marked AS (
    SELECT *, lag((next_date, segment, tier)) OVER (PARTITION BY customer_id ORDER BY snapshot_date)
              IS DISTINCT FROM (snapshot_date, segment, tier) AS starts_spell
    FROM $snapshot_backfill JOIN calendar USING (snapshot_date)
),
started AS (
    SELECT *, max(snapshot_date) FILTER (starts_spell)
              OVER (PARTITION BY customer_id ORDER BY snapshot_date) AS valid_from
    FROM marked
)
SELECT customer_id, valid_from, last(next_date ORDER BY snapshot_date) AS valid_to, segment, tier,
       count(*) AS n_snapshots, valid_to IS NULL AS is_current
FROM started
GROUP BY customer_id, valid_from, segment, tier
