SELECT age_band, sum(amount) AS total_value, sum(amount) / any_value(all_value) AS value_share,
       count(*) AS txn_count, total_value / txn_count AS avg_txn_value,
       count(DISTINCT client_id) AS active_customers, txn_count / nullif(active_customers, 0) AS txns_per_customer
FROM wide, portfolio GROUP BY age_band
