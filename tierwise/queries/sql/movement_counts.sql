SELECT movement, row_number() OVER (ORDER BY count(*) DESC, movement) AS list_position,
       count(*) AS n_customers
FROM $tier_movement
WHERE segment IN ('wholesale', 'projects', 'trades') AND tier <> 'inactive'
GROUP BY movement
QUALIFY bool_or(movement <> 'new') OVER ()
