WITH segments AS (
    SELECT age_band, income_band, credit_band, sum(amount) AS total_value,
           sum(amount) / any_value(all_value) AS value_share,
           count(is_fraud) AS labelled_txns, count(fraud) AS fraud_txns,
           fraud_txns / nullif(labelled_txns, 0) AS fraud_rate, sum(fraud_amount) AS fraud_exposure,
           fraud_exposure / any_value(all_exposure) AS exposure_share
    FROM wide, portfolio GROUP BY age_band, income_band, credit_band
)
SELECT segments.*,
       coalesce(total_value * (SELECT count(total_value) FROM segments) > (SELECT sum(total_value) FROM segments),
                false) AS high_value,
       fraud_txns * all_labelled > all_fraud * labelled_txns AS high_risk
FROM segments, portfolio
