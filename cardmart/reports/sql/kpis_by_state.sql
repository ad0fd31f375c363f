SELECT merchant_state, sum(amount) AS total_value, sum(amount) / any_value(all_value) AS value_share,
       count(*) AS txn_count, count(DISTINCT client_id) AS active_customers,
       count(is_fraud) AS labelled_txns, count(fraud) AS fraud_txns,
       fraud_txns / nullif(labelled_txns, 0) AS fraud_rate, sum(fraud_amount) AS fraud_exposure
FROM wide, portfolio GROUP BY merchant_state
