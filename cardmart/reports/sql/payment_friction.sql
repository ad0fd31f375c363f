SELECT own_decile AS value_decile, channel, count(*) AS txn_count, count(error_category) AS error_txns,
       error_txns / txn_count AS error_rate, sum(amount) FILTER (error_category IS NOT NULL) AS error_value,
       count(DISTINCT client_id) FILTER (error_category IS NOT NULL) AS customers_affected,
       first(error_category ORDER BY same_error DESC, error_category) FILTER (error_category IS NOT NULL) AS top_error
FROM (SELECT *, count(*) OVER (PARTITION BY own_decile, channel, error_category) AS same_error FROM wide)
GROUP BY own_decile, channel
