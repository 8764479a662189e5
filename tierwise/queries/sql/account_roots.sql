-- Walks down from the roots; whoever is never reached hangs on a loop.
WITH RECURSIVE tops AS (
    SELECT contact_id FROM contacts WHERE parent_id IS NULL OR parent_id = contact_id
    UNION (SELECT parent_id FROM contacts EXCEPT SELECT contact_id FROM contacts)
),
reached AS (
    SELECT contact_id, contact_id AS root_id, 0::BIGINT AS n_hops FROM tops
    UNION ALL
    SELECT c.contact_id, root_id, n_hops + 1
    FROM reached JOIN contacts c ON c.parent_id = reached.contact_id
    WHERE c.parent_id <> c.contact_id
)
SELECT contact_id, root_id, n_hops, root_id IS NULL AS in_loop
FROM contacts LEFT JOIN reached USING (contact_id)
