SELECT customer_id, segment, monetary, row_number() OVER so_far AS list_position,
       100 * sum(units) OVER so_far / sum(units) OVER whole AS running_percent,
       CASE WHEN 100 * (sum(units) OVER so_far - units) < 80 * sum(units) OVER whole THEN 'A'
            WHEN 100 * (sum(units) OVER so_far - units) < 95 * sum(units) OVER whole THEN 'B'
            ELSE 'C' END AS abc_class
FROM $dated_metrics
WHERE units > 0
WINDOW whole AS (PARTITION BY segment),
       so_far AS (PARTITION BY segment ORDER BY units DESC, customer_id)
