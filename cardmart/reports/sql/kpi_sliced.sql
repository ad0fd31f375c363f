WITH selections(selection) AS (VALUES ('age_45_54'), ('core_online'), ('debit_grocery_2018'), ('legitimate')),
selected AS (
    SELECT selection, wide.*, transaction_id IS NOT NULL AND (selection != 'legitimate' OR NOT is_fraud) AS counts
    FROM selections LEFT JOIN wide ON CASE selection
        WHEN 'age_45_54' THEN age_band = '45-54'
        WHEN 'core_online' THEN income_band = '$30-50K' AND channel = 'Online'
        WHEN 'debit_grocery_2018' THEN card_type = 'Debit' AND mcc_group = 'Retail & Grocery' AND year = 2018
        ELSE true END
),
shares AS (
    SELECT selection, sum(total_value) FILTER (value_decile = 1) / nullif(sum(total_value), 0) AS top_decile_share
    FROM selections, (SELECT * FROM customer_values LEFT JOIN customers USING (client_id))
    WHERE CASE selection WHEN 'age_45_54' THEN age_band = '45-54' WHEN 'core_online' THEN income_band = '$30-50K'
                         ELSE true END
    GROUP BY selection
)
SELECT selection, sum(amount) FILTER (counts) AS total_value, count(*) FILTER (counts) AS txn_count,
       count(DISTINCT client_id) FILTER (counts) AS active_customers,
       count(is_fraud) AS labelled_txns, count(fraud) AS fraud_txns,
       fraud_txns / nullif(labelled_txns, 0) AS fraud_rate, sum(fraud_amount) AS fraud_exposure,
       any_value(top_decile_share) AS top_decile_share
FROM selected LEFT JOIN shares USING (selection) GROUP BY selection
