WITH years AS (
    SELECT year, channel, count(*) AS txn_count, count(is_fraud) AS labelled_txns,
           count(*) FILTER (is_fraud) AS fraud_txns, fraud_txns / nullif(labelled_txns, 0) AS fraud_rate,
           sum(amount) FILTER (is_fraud) AS fraud_exposure
    FROM wide GROUP BY year, channel
)
SELECT *, txn_count / sum(txn_count) OVER same_year AS txn_share,
       fraud_exposure::DOUBLE / nullif(sum(fraud_exposure) OVER same_year, 0) AS exposure_share,
       fraud_rate / (nullif(sum(fraud_txns) OVER same_year, 0) / sum(labelled_txns) OVER same_year) AS fraud_lift
FROM years
WINDOW same_year AS (PARTITION BY year)
