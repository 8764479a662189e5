WITH old_rates AS (SELECT * FROM fx_rates WHERE rate_date <= DATE '2024-06-15'),
at_old_rates AS (
    WITH run_dates AS (SELECT unnest([DATE '2024-06-15', DATE '2024-06-30']) AS snapshot_date),
         fx_rates AS (SELECT * FROM old_rates)
    SELECT * FROM $letter_standings
)
SELECT customer_id, n.segment, p.tier AS tier_prev, n.tier, letter,
       if(n.held, 'gained', 'lost') AS change,
       CASE WHEN n.segment <> p.segment THEN 'segment_changed'
            WHEN n.rep_name <> p.rep_name AND letter = 'M' THEN 'rep_changed'
            WHEN s.held <> n.held THEN 'exchange_rates'
            WHEN n.active <> p.active OR coalesce(s.figure >= p.bar, false) = n.held
                THEN 'own_metric'
            WHEN coalesce(p.figure >= s.bar, false) = n.held THEN 'bar_moved'
            ELSE 'both' END AS cause
FROM at_old_rates p
JOIN at_old_rates s USING (customer_id, letter)
JOIN $letter_standings n USING (customer_id, letter)
WHERE p.snapshot_date < s.snapshot_date AND p.held <> n.held
