-- Each customer's step from one snapshot to the next, where it is present at both.
WITH history AS $snapshot_backfill,
pairs AS (
    SELECT snapshot_date AS earlier, lead(snapshot_date) OVER (ORDER BY snapshot_date) AS later
    FROM $twice_monthly_dates
)
SELECT a.customer_id, earlier, later, a.segment, a.tier AS tier_from, b.tier AS tier_to
FROM history a
JOIN pairs ON earlier = a.snapshot_date
JOIN history b ON b.customer_id = a.customer_id AND b.snapshot_date = later
