SELECT foreign_key, key_value, count(*) AS txn_count, sum(amount) AS total_value,
       min(transaction_id) AS first_transaction_id
FROM broken_keys GROUP BY ALL
