SELECT ['month', 'quarter', 'year'][1 + grouping(quarter) + grouping(month_num)] AS grain, year, quarter, month_num,
       sum(amount) AS total_value, count(*) AS txn_count, count(DISTINCT client_id) AS active_customers,
       count(is_fraud) AS labelled_txns, count(fraud) AS fraud_txns,
       fraud_txns / nullif(labelled_txns, 0) AS fraud_rate, sum(fraud_amount) AS fraud_exposure
FROM wide GROUP BY year, ROLLUP (quarter, month_num)
