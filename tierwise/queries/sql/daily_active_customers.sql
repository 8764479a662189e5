WITH members AS $dated_segments,
calendar AS (
    SELECT *, DATE '2024-01-01' + unnest(range(182))::INT AS as_of FROM segment_policy
),
member_days AS (
    SELECT calendar.*, customer_id, (as_of + 1)::TIMESTAMP AS day_end
    FROM calendar LEFT JOIN members USING (segment)
)
SELECT segment, as_of, count(d.customer_id) AS n_customers,
       count(*) FILTER (as_of - order_day <= window_days) AS n_active,
       count(*) FILTER (
           as_of - order_day <= window_days
           AND floor(date_diff('microsecond', ordered_at, as_of::TIMESTAMP) / 864e8)
               <= recency_limit
       ) AS n_recent
FROM member_days d
ASOF LEFT JOIN $credited_sales o ON o.customer_id = d.customer_id AND day_end > ordered_at
GROUP BY segment, as_of
