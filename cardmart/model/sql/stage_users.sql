SELECT * EXCLUDE (age_band, income_band, credit_band, debt_to_income) FROM customers
