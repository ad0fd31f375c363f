SELECT CASE WHEN grouping(age_band) = 0 THEN 'age_band' WHEN grouping(income_band) = 0 THEN 'income_band'
            WHEN grouping(credit_band) = 0 THEN 'credit_band' WHEN grouping(mcc_group) = 0 THEN 'mcc_group'
            WHEN grouping(channel) = 0 THEN 'channel' WHEN grouping(card_type) = 0 THEN 'card_type'
            WHEN grouping(card_brand) = 0 THEN 'card_brand' ELSE 'all' END AS slicer,
       coalesce(age_band, income_band, credit_band, mcc_group, channel, card_type, card_brand) AS member,
       sum(amount) AS total_value, count(*) AS txn_count, total_value / nullif(txn_count, 0) AS avg_txn_value,
       count(DISTINCT client_id) AS active_customers,
       txn_count / nullif(active_customers, 0) AS txns_per_customer,
       count(is_fraud) AS labelled_txns, count(fraud) AS fraud_txns,
       fraud_txns / nullif(labelled_txns, 0) AS fraud_rate, sum(fraud_amount) AS fraud_exposure
FROM wide
GROUP BY GROUPING SETS (age_band, income_band, credit_band, mcc_group, channel, card_type, card_brand, ())
