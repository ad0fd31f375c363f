SELECT grouping(income_band, card_type, mcc_group, channel) AS rolled_up, income_band, card_type, mcc_group, channel,
       sum(amount) AS total_value, count(*) AS txn_count, count(DISTINCT client_id) AS active_customers,
       count(is_fraud) AS labelled_txns, count(fraud) AS fraud_txns,
       fraud_txns / nullif(labelled_txns, 0) AS fraud_rate, sum(fraud_amount) AS fraud_exposure
FROM wide GROUP BY CUBE (income_band, card_type, mcc_group, channel) HAVING count(*) > 0
