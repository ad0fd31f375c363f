SELECT date_key, channel, count(*) AS txn_count, sum(amount) AS total_value,
       sum(amount) / count(*) AS avg_txn_value, count(DISTINCT client_id) AS active_customers
FROM feed_facts GROUP BY date_key, channel
