WITH ranked AS (
    SELECT *,
           (rank() OVER own + count(*) OVER own) / 2 / count(*) OVER (PARTITION BY segment) AS p,
           (rank() OVER everyone + count(*) OVER everyone) / 2 / count(*) OVER () AS p_all
    FROM (SELECT DISTINCT * FROM $order_facts)
    WINDOW own AS (PARTITION BY segment ORDER BY amount), everyone AS (ORDER BY amount)
)
SELECT order_id, segment, amount,
       1 + len(list_filter([0.2, 0.4, 0.6, 0.8], lambda edge: p > edge)) AS score_ascending,
       1 + len(list_filter([0.2, 0.4, 0.6, 0.8], lambda edge: 1 - p > edge)) AS score_descending,
       1 + len(list_filter([0.2, 0.4, 0.6, 0.8], lambda edge: p_all > edge)) AS score_overall
FROM ranked
