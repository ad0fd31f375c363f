SELECT channel, count(*) AS txn_count, count(*) / any_value(all_txns) AS txn_share, sum(amount) AS total_value,
       count(is_fraud) AS labelled_txns, count(fraud) AS fraud_txns,
       fraud_txns / nullif(labelled_txns, 0) AS fraud_rate, sum(fraud_amount) AS fraud_exposure,
       fraud_exposure / any_value(all_exposure) AS exposure_share
FROM wide, portfolio GROUP BY channel
