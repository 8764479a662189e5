SELECT currency_id, rate_id, rate_date, rate FROM $dated_rates
