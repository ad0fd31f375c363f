SELECT age_band,
       count(is_fraud) AS labelled_txns, count(fraud) AS fraud_txns,
       fraud_txns / nullif(labelled_txns, 0) AS fraud_rate, sum(fraud_amount) AS fraud_exposure,
       fraud_rate / any_value(portfolio_rate) AS fraud_lift,
       count(DISTINCT client_id) FILTER (is_fraud) AS defrauded_customers
FROM wide, portfolio GROUP BY age_band
