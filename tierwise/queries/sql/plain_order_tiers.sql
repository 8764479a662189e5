WITH terms(segment, window_days, recency_limit) AS (
    VALUES ('AUTOMOBILE', 180, 31), ('BUILDING', 720, 181), ('FURNITURE', 720, 171),
           ('HOUSEHOLD', 548, 167), ('MACHINERY', 720, 106)
),
measured AS (
    SELECT DATE '2001-08-01' AS snapshot_date, c_custkey AS customer_id, segment,
           c_nationkey AS rep_name, recency_limit, 0.6::DOUBLE AS frequency_cut,
           count(o_orderkey) > 0 AS active,
           coalesce(
               floor(date_diff('microsecond', max(o_orderdate), TIMESTAMP '2001-08-01') / 864e8),
               window_days)::BIGINT AS recency_days,
           count(o_orderkey) AS frequency,
           sum(floor(if(isfinite(o_totalprice), o_totalprice, 0) * 10000 + 0.5)::HUGEINT) / 1e4
               AS monetary
    FROM customer
    JOIN terms ON segment = c_mktsegment
    LEFT JOIN orders ON o_custkey = c_custkey AND o_orderstatus IN ('F', 'O')
        AND DATE '2001-08-01' - o_orderdate::DATE BETWEEN 0 AND window_days
    GROUP BY c_custkey, segment, c_nationkey, window_days, recency_limit
)
SELECT customer_id, segment, recency_days, frequency, monetary, r_score, f_score, m_score, tier
FROM $tiered_customers
