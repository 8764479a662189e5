WITH cohorts AS (
    SELECT segment, unnest(['p25', 'med', 'p75', 'p90']) AS stat,
           1 + unnest([0.25, 0.5, 0.75, 0.9]) * (count(*) - 1) AS place,
           list(recency_days ORDER BY recency_days) AS r, list(frequency ORDER BY frequency) AS f,
           list(monetary ORDER BY monetary) AS m
    FROM $dated_metrics
    WHERE active
    GROUP BY segment
)
SELECT segment, stat, r[low] + (r[high] - r[low]) * part AS recency_days,
       f[low] + (f[high] - f[low]) * part AS frequency,
       m[low] + (m[high] - m[low]) * part AS monetary
FROM (SELECT *, floor(place)::INT AS low, ceil(place)::INT AS high, (place % 1)::DOUBLE AS part
      FROM cohorts)
