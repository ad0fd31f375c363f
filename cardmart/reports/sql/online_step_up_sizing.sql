SELECT threshold::BIGINT AS threshold, own_decile AS value_decile, count(*) AS challenged_txns,
       count(DISTINCT client_id) AS customers_touched, coalesce(sum(fraud_amount), 0) AS fraud_value,
       coalesce(sum(amount) FILTER (NOT is_fraud), 0) AS legitimate_value,
       coalesce(sum(amount) FILTER (is_fraud IS NULL), 0) AS unlabelled_value,
       fraud_value / any_value(all_exposure) AS exposure_share
FROM wide, portfolio, (VALUES (0), (50), (100), (250)) rules(threshold)
WHERE channel = 'Online' AND amount > threshold
GROUP BY threshold, own_decile
