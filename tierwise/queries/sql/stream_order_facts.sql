SELECT DISTINCT * FROM $order_facts
