WITH deciles AS (
    SELECT own_decile AS value_decile, count(DISTINCT [client_id]) AS customers, sum(amount) AS total_value,
           count(is_fraud) AS labelled_txns, count(fraud) AS fraud_txns,
           fraud_txns / nullif(labelled_txns, 0) AS fraud_rate, sum(fraud_amount) AS fraud_exposure
    FROM wide GROUP BY own_decile
)
SELECT value_decile, customers, total_value, total_value / all_value AS value_share,
       sum(total_value) OVER (ORDER BY value_decile) / all_value AS cumulative_share,
       labelled_txns, fraud_txns, fraud_rate, fraud_exposure
FROM deciles, portfolio
