WITH trials AS (
    SELECT *, unnest([50, 60, 75, 80])::BIGINT AS m_cut
    FROM (SELECT *, unnest([50, 60, 75, 80])::BIGINT AS f_cut FROM $scored_customers)
),
retiered AS (
    SELECT *, r || if(f_pct >= f_cut / 100, 'F', '')
                || if(last_tie_index * 100 >= last_index * m_cut, 'M', '') AS letters,
           if(active, coalesce(nullif(letters, ''), 'other'), 'inactive') AS new_tier
    FROM trials
)
SELECT f_cut, m_cut, segment, new_tier AS tier, count(*) AS n_customers,
       count(*) FILTER (new_tier <> retiered.tier) AS n_changed, sum(units) / 1e4 AS volume
FROM retiered
GROUP BY f_cut, m_cut, segment, new_tier
