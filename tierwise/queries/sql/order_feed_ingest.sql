SELECT * EXCLUDE (currency_name, reason, payload) FROM $decoded_messages WHERE reason IS NULL
