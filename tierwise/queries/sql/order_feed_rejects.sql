SELECT feed_id, reason, payload FROM $decoded_messages WHERE reason IS NOT NULL
