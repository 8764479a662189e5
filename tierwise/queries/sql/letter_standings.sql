-- Per date, customer and letter: whether it is held, the customer's figure and the bar for it.
WITH bars AS (
    SELECT *, min(frequency) FILTER (f = 'F') OVER (PARTITION BY snapshot_date, segment) AS f_bar
    FROM $scored_customers LEFT JOIN $rep_thresholds USING (snapshot_date, segment, rep_name)
)
SELECT snapshot_date, customer_id, segment, rep_name, active, tier,
       unnest(['R', 'F', 'M']) AS letter, unnest([r, f, m]) <> '' AS held,
       unnest([-recency_days, frequency, monetary]) AS figure,
       unnest([-recency_limit, f_bar, threshold]) AS bar
FROM bars
