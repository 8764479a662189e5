WITH portfolios AS (
    SELECT snapshot_date, rep_name, segment, list(monetary ORDER BY monetary) AS sorted,
           count(*) AS n_active, count(*) FILTER (m = 'M') AS n_at_or_above,
           1 + 0.6 * (n_active - 1) AS place,
           sorted[floor(place)::INT] AS low, sorted[ceil(place)::INT] AS high
    FROM $scored_customers
    WHERE active
    GROUP BY snapshot_date, rep_name, segment
)
SELECT snapshot_date, rep_name, segment, low + (high - low) * (place % 1)::DOUBLE AS threshold,
       n_active, n_at_or_above
FROM portfolios
