SELECT if(grouping(card_type) = 0, 'card_type', 'card_brand') AS attribute,
       coalesce(card_type, card_brand) AS member, count(*) AS txn_count,
       count(is_fraud) AS labelled_txns, count(fraud) AS fraud_txns,
       fraud_txns / nullif(labelled_txns, 0) AS fraud_rate, sum(fraud_amount) AS fraud_exposure,
       fraud_rate / any_value(portfolio_rate) AS fraud_lift
FROM wide, portfolio GROUP BY GROUPING SETS (card_type, card_brand)
