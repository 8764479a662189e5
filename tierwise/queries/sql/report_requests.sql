WITH everyone AS $tier_movement,
requests(request_id, asked_from, asked_to, rep, segments, tiers) AS (
    VALUES (1, NULL, NULL, NULL, NULL, NULL),
           (2, DATE '2024-01-01', NULL,
            (SELECT rep_name FROM everyone WHERE is_active_rep
             GROUP BY rep_name ORDER BY count(*) DESC, rep_name LIMIT 1),
            'wholesale,trades', 'RFM,RF,RM,FM,R'),
           (3, DATE '2020-01-01', DATE '2030-12-31', NULL, NULL, NULL),
           (4, NULL, DATE '2023-03-31', NULL, NULL, NULL),
           (5, DATE '2024-03-31', DATE '2024-01-01', NULL, NULL, NULL),
           (6, NULL, DATE '2019-12-31', NULL, NULL, NULL)
),
resolved AS (
    SELECT requests.*, snapshot_date, coalesce(asked_to, period_to) AS ends,
           coalesce(asked_from, if(period_from > ends, first_date, period_from)) AS starts,
           CASE WHEN ends < first_date OR starts > last_date THEN 'outside'
                WHEN starts > ends THEN 'inverted' ELSE 'stored' END AS status,
           greatest(starts, first_date) AS first_day, least(ends, last_date) AS last_day
    FROM requests, $report_date_bounds
),
figures AS (
    SELECT request_id, count(DISTINCT c.customer_id) AS n_customers,
           count(DISTINCT o.customer_id) AS n_buyers, sum(units) / 1e4 AS volume
    FROM resolved r
    JOIN everyone c ON coalesce(c.rep_name = rep, true)
                   AND coalesce(c.segment IN split(segments, ','), true)
                   AND coalesce(c.tier IN split(tiers, ','), true)
    LEFT JOIN $segmented_orders o
           ON o.customer_id = c.customer_id AND order_day BETWEEN first_day AND last_day
    GROUP BY request_id
),
reports AS (
    SELECT request_id, snapshot_date, first_day AS period_from, last_day AS period_to,
           rep AS rep_name, segments, tiers,
           if(coalesce(rep, segments) IS NULL, 'All customers',
              concat_ws(' · ', rep, replace(segments, ',', ' · '))) AS title,
           coalesce(n_customers, 0) AS n_customers, coalesce(n_buyers, 0) AS n_buyers,
           coalesce(volume, 0) AS volume
    FROM resolved LEFT JOIN figures USING (request_id)
    WHERE status = 'stored'
)
SELECT request_id::BIGINT AS request_id, status, reports.* EXCLUDE (request_id)
FROM resolved LEFT JOIN reports USING (request_id)
