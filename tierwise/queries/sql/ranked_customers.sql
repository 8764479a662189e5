-- The rows of `measured` with their percentiles, and their place in their rep's portfolio.
SELECT *, active AND count(*) OVER cohort > 1 AS is_ranked,
       if(is_ranked, 1 - (rank() OVER r + count(*) OVER r) / 2 / count(*) OVER cohort, 0) AS r_pct,
       if(is_ranked, (rank() OVER f + count(*) OVER f) / 2 / count(*) OVER cohort, 0) AS f_pct,
       if(is_ranked, (rank() OVER m + count(*) OVER m) / 2 / count(*) OVER cohort, 0) AS m_pct,
       count(*) OVER (portfolio ORDER BY monetary) - 1 AS last_tie_index,
       count(*) OVER portfolio - 1 AS last_index
FROM measured
WINDOW cohort AS (PARTITION BY snapshot_date, segment, active),
       r AS (PARTITION BY snapshot_date, segment, active ORDER BY recency_days),
       f AS (PARTITION BY snapshot_date, segment, active ORDER BY frequency),
       m AS (PARTITION BY snapshot_date, segment, active ORDER BY monetary),
       portfolio AS (PARTITION BY snapshot_date, segment, active, rep_name)
