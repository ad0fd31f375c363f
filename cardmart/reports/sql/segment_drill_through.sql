SELECT client_id, current_age, gender, income_band, credit_band, debt_to_income, txn_count, total_value,
       value_decile, recency_days, fraud_txns, fraud_exposure
FROM customers JOIN customer_values USING (client_id)
JOIN (SELECT client_id, count(fraud) AS fraud_txns, sum(fraud_amount) AS fraud_exposure FROM wide GROUP BY ALL)
    USING (client_id)
WHERE current_age BETWEEN 45 AND 54
