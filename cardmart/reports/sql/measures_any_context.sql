WITH shares AS (
    SELECT age_band, sum(total_value) FILTER (value_decile = 1) / nullif(sum(total_value), 0) AS top_decile_share
    FROM customer_values LEFT JOIN customers USING (client_id) GROUP BY age_band
),
cells AS (
    SELECT age_band, card_type, mcc_group,
           sum(amount) AS total_value, count(*) AS txn_count, total_value / nullif(txn_count, 0) AS avg_txn_value,
           count(DISTINCT client_id) AS active_customers,
           txn_count / nullif(active_customers, 0) AS txns_per_customer,
           count(is_fraud) AS labelled_txns, count(fraud) AS fraud_txns,
           fraud_txns / nullif(labelled_txns, 0) AS fraud_rate, sum(fraud_amount) AS fraud_exposure
    FROM wide GROUP BY age_band, card_type, mcc_group
)
SELECT cells.*, top_decile_share FROM cells LEFT JOIN shares ON shares.age_band IS NOT DISTINCT FROM cells.age_band
