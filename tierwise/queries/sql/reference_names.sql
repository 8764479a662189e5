WITH messages AS (SELECT * FROM $decoded_messages WHERE reason IS NULL),
links AS (
    SELECT 'contact' AS entity, contact_id AS entity_id, contact_name AS name, changed_at, feed_id,
           contact_id IN (SELECT contact_id FROM contacts) AS is_known
    FROM messages
    UNION ALL
    SELECT 'rep', rep_id, rep_name, changed_at, feed_id, rep_id IN (SELECT rep_id FROM reps)
    FROM messages
    UNION ALL
    SELECT 'currency', currency_id, currency_name, changed_at, feed_id,
           currency_id IN (SELECT currency_id FROM currencies)
    FROM messages
)
SELECT entity, entity_id,
       first(name ORDER BY changed_at DESC, feed_id DESC) FILTER (name IS NOT NULL) AS entity_name,
       count(*) AS n_messages, is_known
FROM links
WHERE entity_id IS NOT NULL
GROUP BY ALL
