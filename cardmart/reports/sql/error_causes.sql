SELECT cause, channel, count(*) AS txn_count, count(*) FILTER (causes = 1) AS sole_txns, sum(amount) AS total_value,
       count(is_fraud) AS labelled_txns, count(*) FILTER (is_fraud) AS fraud_txns,
       fraud_txns / nullif(labelled_txns, 0) AS fraud_rate
FROM (SELECT *, count(*) OVER (PARTITION BY transaction_id) AS causes
      FROM (SELECT DISTINCT transaction_id, channel, amount, is_fraud, trim(part) AS cause
            FROM (SELECT *, unnest(string_split(error_category, ',')) AS part FROM facts)))
GROUP BY cause, channel
