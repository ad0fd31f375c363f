SELECT * EXCLUDE (value_rank) FROM customer_values
