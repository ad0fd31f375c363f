WITH cohorts AS (
    SELECT (current_age >= 65) IS TRUE AS is_senior, (card_type = 'Debit (Prepaid)') IS TRUE AS is_prepaid,
           (channel = 'Online') IS TRUE AS is_online, count(*) AS txn_count, sum(amount) AS total_value,
           count(is_fraud) AS labelled_txns, count(fraud) AS fraud_txns,
           fraud_txns / nullif(labelled_txns, 0) AS fraud_rate, sum(fraud_amount) AS fraud_exposure
    FROM wide GROUP BY ALL
)
SELECT *, fraud_rate / (SELECT nullif(count(fraud), 0) / count(is_fraud) FROM wide
                        WHERE ((channel = 'Online') IS TRUE) = is_online) AS channel_lift
FROM cohorts
