SELECT sum(amount) AS total_value, count(*) AS txn_count, total_value / nullif(txn_count, 0) AS avg_txn_value,
       count(DISTINCT client_id) AS active_customers,
       txn_count / nullif(active_customers, 0) AS txns_per_customer,
       count(is_fraud) AS labelled_txns, count(fraud) AS fraud_txns,
       fraud_txns / nullif(labelled_txns, 0) AS fraud_rate, sum(fraud_amount) AS fraud_exposure,
       (SELECT sum(total_value) FILTER (value_decile = 1) / nullif(sum(total_value), 0) FROM customer_values)
           AS top_decile_share
FROM wide
