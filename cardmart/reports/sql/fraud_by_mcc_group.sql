SELECT mcc_group, count(*) AS txn_count, sum(amount) AS total_value,
       sum(amount) / any_value(all_value) AS value_share,
       count(is_fraud) AS labelled_txns, count(fraud) AS fraud_txns,
       fraud_txns / nullif(labelled_txns, 0) AS fraud_rate, sum(fraud_amount) AS fraud_exposure,
       fraud_rate / any_value(portfolio_rate) AS fraud_lift
FROM wide, portfolio GROUP BY mcc_group
