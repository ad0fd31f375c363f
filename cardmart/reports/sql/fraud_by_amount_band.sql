WITH sizes AS (
    SELECT CASE WHEN amount >= 1000 THEN '$1K+' WHEN amount >= 250 THEN '$250-1K' WHEN amount >= 50 THEN '$50-250'
                WHEN amount >= 10 THEN '$10-50' WHEN amount >= 0 THEN '<$10' WHEN amount < 0 THEN 'Refund'
           END AS amount_band, count(*) AS txn_count, count(is_fraud) AS labelled_txns,
           count(*) FILTER (is_fraud) AS fraud_txns, fraud_txns / nullif(labelled_txns, 0) AS fraud_rate,
           sum(amount) FILTER (is_fraud) AS fraud_exposure
    FROM facts GROUP BY amount_band
)
SELECT *, fraud_txns / nullif(sum(fraud_txns) OVER (), 0) AS case_share,
       fraud_exposure::DOUBLE / nullif(sum(fraud_exposure) OVER (), 0) AS exposure_share
FROM sizes
