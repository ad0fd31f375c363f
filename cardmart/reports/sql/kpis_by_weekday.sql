SELECT day_of_week, channel, day_name, is_weekend,
       sum(amount) AS total_value, count(*) AS txn_count, sum(amount) / count(*) AS avg_txn_value,
       count(is_fraud) AS labelled_txns, count(fraud) AS fraud_txns,
       fraud_txns / nullif(labelled_txns, 0) AS fraud_rate, sum(fraud_amount) AS fraud_exposure
FROM wide GROUP BY day_of_week, channel, day_name, is_weekend
