SELECT year, channel, count(*) AS txn_count, count(is_fraud) AS labelled_txns,
       count(*) - count(is_fraud) AS unlabelled_txns, count(is_fraud) / count(*) AS coverage,
       sum(amount) FILTER (is_fraud IS NOT NULL) AS labelled_value,
       sum(amount) FILTER (is_fraud IS NULL) AS unlabelled_value
FROM wide GROUP BY year, channel
