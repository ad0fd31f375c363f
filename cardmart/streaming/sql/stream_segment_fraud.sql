SELECT age_band, mcc_group, count(*) AS txn_count, sum(amount) AS total_value, count(is_fraud) AS labelled_txns,
       count(*) FILTER (is_fraud) AS fraud_txns, fraud_txns / nullif(labelled_txns, 0) AS fraud_rate,
       sum(amount) FILTER (is_fraud) AS fraud_exposure
FROM feed_facts LEFT JOIN customers USING (client_id) LEFT JOIN categories USING (mcc_code)
GROUP BY age_band, mcc_group
