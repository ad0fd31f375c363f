SELECT *, row_number() OVER riskiest AS risk_rank,
       sum(fraud_exposure) OVER riskiest / nullif(sum(fraud_exposure) OVER (), 0) AS cumulative_exposure_share,
       sum(total_value) OVER riskiest / nullif(sum(total_value) OVER (), 0) AS cumulative_value_share
FROM (SELECT mcc_code, mcc_group, coalesce(sum(amount), 0) AS total_value, count(is_fraud) AS labelled_txns,
             count(fraud) AS fraud_txns, fraud_txns / labelled_txns AS fraud_rate,
             coalesce(sum(fraud_amount), 0) AS fraud_exposure
      FROM wide WHERE mcc_group IS NOT NULL GROUP BY mcc_code, mcc_group HAVING labelled_txns > 0)
WINDOW riskiest AS (ORDER BY fraud_rate DESC, mcc_code)
